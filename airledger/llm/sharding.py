"""Reshard stored documents to new capacities, moving as few bytes as possible.

Each old shard is hash-partitioned into blocks. A minimum-cost flow from the old shard sizes to the
new capacities, where unmoved bytes cost 0 and moved bytes cost 1, determines how much each shard
keeps and transfers. Blocks are assigned according to that flow, and only the shards that lose or gain
rows are rewritten. The plan has a fixed number of blocks per shard, regardless of row count.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heapreplace
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.llm.common.documents import unique_column_name
from airledger.llm.kernels.flow import Arc, min_cost_flow
from airledger.operators.joins import broadcast_if_small
from airledger.sources.files import escape_glob
from airledger.sources.scratch import Workspace, frugal_queries

ROW_OVERHEAD_BYTES = 16


def row_size(text: Column) -> Column:
    """Estimate a row's size as the byte length of its text plus a fixed overhead."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES


def _plan_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Build a lookup table from driver-side plan rows, broadcast if small, to join to the documents."""
    return broadcast_if_small(
        spark.createDataFrame(
            pa.table(list(map(list, zip(*rows, strict=True))), columns)
        )
    )


def _with_source_location(df: DataFrame) -> DataFrame:
    """Return each Parquet ``row`` as a struct, with its source ``file`` and its ``row_index`` in that file."""
    metadata = df.metadataColumn("_metadata")
    return df.select(F.struct("*"), metadata["file_path"], metadata["row_index"]).toDF(
        "row", "file", "row_index"
    )


class ShardFile(NamedTuple):
    """One Parquet file of a shard, identified by the URI that Spark reports."""

    shard: int
    uri: str
    rows: int


@dataclass(frozen=True)
class Shards:
    """Numbered shards, each consisting of Parquet files ordered by name."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @staticmethod
    def of_table(spark: SparkSession, path: str) -> "Shards":
        """Load an unpartitioned Parquet table, treating each non-empty file as one shard."""
        df = spark.read.parquet(escape_glob(path))
        row_counts = sorted(_with_source_location(df).groupBy("file").count().collect())
        return Shards(
            spark,
            df.schema,
            [ShardFile(shard, *file) for shard, file in enumerate(row_counts)],
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Shards":
        """Load shards from a manifest written by `save`."""
        schema, files = spark.read.parquet(escape_glob(path)).first()
        return Shards(
            spark,
            StructType.fromJson(json.loads(schema)),
            [ShardFile(*file) for file in json.loads(files)],
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory, for readers and for the next resharding."""
        manifest = pa.table(
            {"schema": [self.schema.json()], "files": [json.dumps(self.files)]}
        )
        self.spark.createDataFrame(manifest).write.parquet(path)

    def records(self) -> DataFrame:
        """Return each ``row`` as a struct, with its ``shard`` and its position in that shard (``slot``)."""
        if not self.files:
            empty_df = self.spark.createDataFrame([], self.schema)
            return empty_df.selectExpr("struct(*) AS row", "0 AS shard", "0L AS slot")
        row_counts, offsets = Counter(), []
        for file in sorted(self.files):
            offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        offsets_df = _plan_table(self.spark, offsets, ["file", "shard", "first_slot"])
        df = self.spark.read.schema(self.schema).parquet(
            *[escape_glob(unquote(file.uri)) for file in self.files]
        )
        return (
            _with_source_location(df)
            .join(offsets_df, "file")
            .selectExpr("row", "shard", "first_slot + row_index AS slot")
        )

    def read(self) -> DataFrame:
        """Return the documents with their ``shard`` and ``slot``, a contiguous 0-based index within the shard."""
        data_cols = [
            F.col("row")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        return self.records().select(*data_cols, F.col("shard").cast("int"), "slot")


class Resharding(NamedTuple):
    """Result of `reshard`: the new ``shards``, the ids of the ``rewritten`` ones, and the number of bytes moved."""

    shards: Shards
    rewritten: set[int]
    moved_bytes: int


def plan_shard_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the bytes allocated to each (old shard, new shard) pair, minimizing data movement.

    All moves cost the same, so routing them through one hub avoids an arc per pair of shards.
    """
    total = sum(sizes.values())
    retain_arcs = [
        Arc(("old", shard), ("new", shard), total, 0)
        for shard in sizes
        if shard < len(capacities)
    ]
    send_arcs = [Arc(("old", shard), "hub", total, 1) for shard in sizes]
    receive_arcs = [
        Arc("hub", ("new", shard), total, 0) for shard in range(len(capacities))
    ]
    arcs = [*retain_arcs, *send_arcs, *receive_arcs]
    arcs += [Arc("source", ("old", shard), size, 0) for shard, size in sizes.items()]
    arcs += [
        Arc(("new", shard), "sink", capacity, 0)
        for shard, capacity in enumerate(capacities)
    ]
    flow = dict(zip(arcs, min_cost_flow(arcs, "source", "sink"), strict=True))

    transfers = {
        (arc.tail[1], arc.head[1]): flow[arc] for arc in retain_arcs if flow[arc]
    }
    for send_arc in send_arcs:
        while flow[send_arc]:
            if num_bytes := min(flow[send_arc], flow[receive_arcs[-1]]):
                transfers[send_arc.tail[1], receive_arcs[-1].head[1]] = num_bytes
                flow[send_arc] -= num_bytes
                flow[receive_arcs[-1]] -= num_bytes
            else:
                receive_arcs.pop()
    return transfers


def assign_blocks_to_shards(
    block_sizes: Mapping[tuple[int, int], int], capacities: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Assign each block, keyed by (old shard, block id), to a new shard.

    Blocks are assigned greedily, largest first, following the transfer plan. A block that fits no planned
    transfer goes to the shard with the most free space, so small blocks offset the skew left by large ones.
    """
    shard_sizes = Counter()
    for (shard, _), size in block_sizes.items():
        shard_sizes[shard] += size
    quotas = defaultdict(dict)
    for (source, target), quota in plan_shard_transfers(
        shard_sizes, capacities
    ).items():
        quotas[source][target] = quota
    free_bytes, assignments = list(capacities), {}
    heapify(free_heap := [(-free, shard) for shard, free in enumerate(free_bytes)])
    for (source, block_id), size in sorted(
        block_sizes.items(), key=lambda item: (-item[1], item[0])
    ):
        candidates = [
            target
            for target, quota in quotas[source].items()
            if min(quota, free_bytes[target]) >= size
        ]
        if candidates:
            target = max(candidates, key=quotas[source].get)
        else:
            while -free_heap[0][0] != free_bytes[target := free_heap[0][1]]:
                heapreplace(free_heap, (-free_bytes[target], target))
        if target in quotas[source]:
            quotas[source][target] -= size
        free_bytes[target] -= size
        assignments[source, block_id] = target
    return assignments


def _with_block_ids(
    df: DataFrame, overrides_df: DataFrame, block_counts_df: DataFrame
) -> DataFrame:
    """Add each row's block key: the old shard that owns the block (``home``) and the id within it (``number``)."""
    joined_df = (
        df.join(overrides_df, "digest", "left")
        .withColumn("home", F.coalesce("home", "shard"))
        .join(block_counts_df, "home")
    )
    block_hash = F.when(F.col("is_oversized"), F.xxhash64("shard", "slot")).otherwise(
        F.col("digest")
    )
    return joined_df.withColumn("number", F.pmod(block_hash, F.col("blocks")))


def _read_with_size_and_digest(shards: Shards) -> DataFrame:
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return shards.records().withColumns(
        {"size": row_size(text), "digest": F.xxhash64(text)}
    )


def _plan_file_layout(
    block_sizes: Mapping[tuple[int, int], int],
    capacities: Sequence[int],
    file_bytes: int,
) -> tuple[list, int]:
    """Return each block with its new shard, global byte offset and size, aligning shards to file boundaries.

    Also returns the total number of files.
    """
    blocks_by_shard = defaultdict(list)
    layout = []
    offset = 0
    for block, target in sorted(
        assign_blocks_to_shards(block_sizes, capacities).items()
    ):
        blocks_by_shard[target].append(block)
    for target, blocks in blocks_by_shard.items():
        for block in blocks:
            layout.append((*block, target, offset, block_sizes[block]))
            offset += block_sizes[block]
        offset += -offset % file_bytes
    return layout, offset // file_bytes


def _write(
    assigned_df: DataFrame, path: str, num_files: int, file_bytes: int
) -> list[ShardFile]:
    """Write rows partitioned by ``new`` shard. A hashed offset within its block picks each row's task and file."""
    docs = assigned_df.select("row.*")
    shard_col = unique_column_name(docs, "shard")
    file_id = F.expr(
        f"int((offset + pmod(xxhash64(shard, slot), bytes)) div {file_bytes})"
    )
    sorted_df = assigned_df.repartitionById(num_files, file_id).sortWithinPartitions(
        "new", "shard", "slot"
    )
    with frugal_queries(assigned_df.sparkSession):
        sorted_df.select("row.*", F.col("new").alias(shard_col)).write.partitionBy(
            shard_col
        ).parquet(path)
    reader = assigned_df.sparkSession.read.schema(
        StructType([*docs.schema]).add(shard_col, "integer")
    )
    written_df = reader.parquet(escape_glob(path))
    row_counts_df = (
        _with_source_location(written_df)
        .groupBy(F.col("row")[shard_col], "file")
        .count()
    )
    return [ShardFile(*file) for file in row_counts_df.collect()]


def reshard(
    source: Shards,
    weights: Sequence[float],
    path: str,
    blocks_per_shard: int = 128,
    file_bytes: int = 1 << 27,
) -> Resharding:
    """Redistribute the documents into one shard per entry of ``weights``, sized proportionally.

    Changed shards are written to the new directory ``path``, in files of up to about
    ``file_bytes``. The others keep their files, and no existing file is modified or deleted. Each shard
    is within one block of its target size. Identical texts are co-located in one shard, unless together
    they would fill over half of the smallest shard, in which case they are distributed like other rows.

    Null texts are treated as empty, and duplicate rows are kept. Only ``text`` is inspected; all columns
    are written unchanged. Small inputs may leave shards empty, and empty input produces no files.
    A text is never split, even if it overfills its shard. `Shards.read` hides input columns named
    ``shard`` or ``slot``.
    """
    if not weights or min(weights) <= 0:
        raise ValueError(f"give at least one share, and only positive ones: {weights}")
    if not source.files:
        return Resharding(source, set(), 0)
    spark, total_weight = source.spark, sum(weights)
    with Workspace(spark, "reshard") as workspace:
        metadata_df = workspace.stage(_read_with_size_and_digest(source).drop("row"))
        sizes = dict(metadata_df.groupBy("shard").agg(F.sum("size")).collect())
        total_bytes = sum(sizes.values())
        capacities = [ceil(total_bytes * weight / total_weight) for weight in weights]
        counts = [
            (shard, ceil(size * len(weights) * blocks_per_shard / total_bytes))
            for shard, size in sizes.items()
        ]
        block_counts_df = _plan_table(spark, counts, ["home", "blocks"])

        is_oversized = F.sum("size") > min(capacities) / 2
        digest_groups_df = metadata_df.groupBy("digest").agg(
            F.when(
                ~is_oversized & (F.min("shard") < F.max("shard")), F.min("shard")
            ).alias("home"),
            is_oversized.alias("is_oversized"),
        )
        overrides_df = broadcast_if_small(
            workspace.stage(digest_groups_df.filter("is_oversized OR home IS NOT NULL"))
        )
        blocks = (
            _with_block_ids(metadata_df, overrides_df, block_counts_df)
            .groupBy("home", "number")
            .agg(F.sum("size"))
            .collect()
        )
        layout, num_files = _plan_file_layout(
            {(shard, block_id): size for shard, block_id, size in blocks},
            capacities,
            file_bytes,
        )
        layout_df = _plan_table(
            spark, layout, ["home", "number", "new", "offset", "bytes"]
        )

        def with_target_shard(df: DataFrame) -> DataFrame:
            return _with_block_ids(df, overrides_df, block_counts_df).join(
                layout_df, ["home", "number"]
            )

        transfers_df = (
            with_target_shard(metadata_df)
            .filter("shard != new")
            .selectExpr("stack(2, shard, size, new, 0L) AS (shard, sent)")
        )
        sent_bytes = dict(transfers_df.groupBy("shard").agg(F.sum("sent")).collect())
        affected = Shards(
            spark,
            source.schema,
            [file for file in source.files if file.shard in sent_bytes],
        )
        new_files = (
            _write(
                with_target_shard(_read_with_size_and_digest(affected)),
                path,
                num_files,
                file_bytes,
            )
            if sent_bytes
            else []
        )
    all_files = sorted(
        [*new_files, *(file for file in source.files if file.shard not in sent_bytes)]
    )
    return Resharding(
        Shards(spark, source.schema, all_files),
        {file.shard for file in new_files},
        sum(sent_bytes.values()),
    )
