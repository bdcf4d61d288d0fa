"""Task-local counting of connections within blocks of arrival and departure events."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from airledger.functions.clock import MINUTE

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATION = ["airport", "Carrier"]
BLOCK = [*STATION, "block"]
# In order: all pairs, pairs where both flights operated, pairs with both delays known, and the missed subset of those.
COUNTS = ["planned", "flown", "timed", "missed"]


def _block_start_mask(events: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        pc.not_equal(events[name][1:], events[name][:-1]).to_numpy(zero_copy_only=False)
        for name in BLOCK
    ]
    return np.concatenate([[True], np.logical_or.reduce(key_changes)])


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted events so that no block is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        if split_idx := int(np.flatnonzero(_block_start_mask(batch))[-1]):
            yield pa.concat_batches([*buffer, batch[:split_idx]])
            buffer = []
        buffer.append(batch[split_idx:])
    if buffer:
        yield pa.concat_batches(buffer)


def _count_below(
    values: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count the values below the bound in each ``[start, end)`` range. Values and bounds must be non-negative.

    Uses a wavelet matrix: from the most significant bit down, values with a 0 bit are stably partitioned
    to the front, and each range narrows to the values whose bit matches that of its bound.
    """
    counts = np.zeros(len(bounds), np.int64)
    for bit in reversed(
        range(int(max(values.max(initial=0), bounds.max(initial=0))).bit_length())
    ):
        value_bit_clear, bound_bit_set = (values >> bit) & 1 == 0, (
            bounds >> bit
        ) & 1 == 1
        zero_rank = np.concatenate([[0], np.cumsum(value_bit_clear)])
        counts += bound_bit_set * (zero_rank[end] - zero_rank[start])
        start, end = (
            np.where(bound_bit_set, zero_rank[-1] + i - zero_rank[i], zero_rank[i])
            for i in (start, end)
        )
        values = np.concatenate([values[value_bit_clear], values[~value_bit_clear]])
    return counts


def count_connections(
    batches: Iterable[pa.RecordBatch], window_seconds: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `COUNTS` per block from events sorted by block.

    Each arrival is paired with the departures in a window of ``window_seconds``.
    """
    for events in _align_batches_to_blocks(batches):
        is_block_start = _block_start_mask(events)
        block_id, seconds = np.cumsum(is_block_start) - 1, events["second"].to_numpy()
        flags = (events["lands"], events["flew"], events["delay"].is_valid())
        is_arrival, is_flown, has_known_delay = (
            flag.to_numpy(zero_copy_only=False) for flag in flags
        )
        actual_rank = np.unique(
            seconds + events["delay"].fill_null(0).to_numpy() * MINUTE,
            return_inverse=True,
        )[1]
        route_key = (
            block_id * len(events)
            + events["other"].dictionary_encode().indices.to_numpy()
        )
        totals = {name: np.zeros(block_id[-1] + 1, np.int64) for name in COUNTS}
        # Count all pairs first, then subtract those that return to the inbound flight's origin.
        for sign, group_id in (
            (1, block_id),
            (-1, np.unique(route_key, return_inverse=True)[1]),
        ):
            sort_key = group_id * (seconds.max() + window_seconds) + seconds
            order = np.argsort(sort_key)
            for name, indices in (
                ("planned", order),
                ("flown", order[is_flown[order]]),
                ("timed", order[has_known_delay[order]]),
            ):
                inbound, outbound = (
                    indices[is_arrival[indices]],
                    indices[~is_arrival[indices]],
                )
                start, end = (
                    np.searchsorted(sort_key[outbound], sort_key[inbound] + offset)
                    for offset in (0, window_seconds)
                )
                np.add.at(totals[name], block_id[inbound], sign * (end - start))
                if name == "timed":
                    missed = _count_below(
                        actual_rank[outbound], start, end, actual_rank[inbound]
                    )
                    np.add.at(totals["missed"], block_id[inbound], sign * missed)
        yield pa.RecordBatch.from_pydict(
            {name: events[name].filter(is_block_start) for name in STATION} | totals
        )
