"""Merge new rows into a stored dataset, rewriting only the affected date partitions (periods)."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.columns import select_existing, union_by_name
from airledger.operators.joins import join_null_safe, split_by_keys
from airledger.operators.sizing import fits_broadcast
from airledger.sources.datasets import Dataset

Transform = Callable[[DataFrame], DataFrame]


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe ``semi`` or ``anti`` join on ``keys``, which must satisfy `fits_broadcast`."""
    return join_null_safe(df, F.broadcast(keys), keys.columns, how)


def merge_into(
    dataset: Dataset,
    updates_df: DataFrame,
    key_columns: Sequence[str] | None,
    combine: Transform,
    regroup: bool = True,
) -> set[str]:
    """Upsert ``updates_df`` by applying ``combine`` to each key's old and new rows; return the rewritten periods.

    ``combine`` must process each key independently. If it is also insensitive to order and duplicates,
    like a minimum or a distinct, then so is the merge: updates can be batched arbitrarily and replayed.

    Pass ``key_columns`` only if ``combine`` leaves already stored rows unchanged. Rows with other keys
    can then be copied to the new files without a shuffle, except for the few false positives from
    `split_by_keys`. With ``None``, ``combine`` always runs on every row of the affected periods.
    ``regroup`` can be disabled if the output of ``combine`` is already clustered by period.
    """
    if not dataset.exists():
        return dataset.publish(combine(updates_df), regroup=regroup).periods()
    periods = dataset.calendar.periods_in(updates_df)
    if not periods:
        return periods

    def apply_updates(base_df: DataFrame) -> DataFrame:
        merged_df = combine(
            union_by_name([updates_df, select_existing(base_df, updates_df.columns)])
        )
        return dataset.calendar.regroup(merged_df) if regroup else merged_df

    existing_df = dataset.read(periods)
    if key_columns:
        matched_df, unmatched_df = split_by_keys(
            existing_df, updates_df.select(*key_columns)
        )
        result_df = apply_updates(matched_df).unionByName(unmatched_df)
    else:
        result_df = apply_updates(existing_df)
    dataset.replace_periods(result_df, periods, regroup=False)
    return periods


def replace_rows(
    dataset: Dataset, new_df: DataFrame, stale_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Delete stored rows that share a non-null key with ``stale_df``, and insert ``new_df``.

    Rows with the same key must belong to the same period.
    """
    if not dataset.exists():
        dataset.publish(new_df)
    elif periods := dataset.calendar.periods_in(union_by_name([new_df, stale_df])):
        unchanged_df = dataset.read(periods).join(
            stale_df.select(*key_columns), list(key_columns), "left_anti"
        )
        dataset.replace_periods(new_df.unionByName(unchanged_df), periods)


def recompute_periods(
    source: Dataset,
    target: Dataset,
    periods: set[str],
    transform: Transform,
    changed_keys: DataFrame | None = None,
) -> None:
    """Recompute the given periods of ``target`` from the same periods of ``source``.

    If ``transform`` processes each key independently, pass ``changed_keys``. When they are small enough
    to broadcast, only those keys are recomputed and the remaining rows are copied without a shuffle.
    """
    target_exists = target.exists()
    if target_exists and not periods:
        return
    if target_exists and changed_keys is not None and fits_broadcast(changed_keys):
        recomputed_df = target.calendar.regroup(
            transform(_filter_by_keys(source.read(periods), changed_keys, "semi"))
        )
        target.replace_periods(
            recomputed_df.unionByName(
                _filter_by_keys(target.read(periods), changed_keys, "anti")
            ),
            periods,
            regroup=False,
        )
    else:
        target.replace_periods(transform(source.read(periods)), periods)
