"""Jobs that run each operator on a full table with production settings. Each takes a session and a data directory.

Jobs report the outcome for every row, with hashes in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import quality
from airledger.llm.common.documents import text_bytes
from airledger.llm.embedding_dedup import near_duplicate_vectors
from airledger.llm.mixing import plan_mix, repeat_rows
from airledger.llm.packing import pack_documents
from airledger.llm.pivot_search import PivotIndex, quantize
from airledger.llm.secret_scan import BASE_KINDS, KINDS, find_secrets
from airledger.llm.sharding import Shards, reshard, row_size
from airledger.llm.simhash import find_near_duplicate_groups
from airledger.llm.substring_dedup import remove_repeated_windows
from airledger.llm.suffix_dedup import remove_repeated_bytes
from airledger.llm.tokens import resolve_tokenizer_path
from airledger.sources.files import escape_glob
from airledger.sources.scratch import new_scratch_path, staged

QUALITY_THRESHOLD = 0.3
SIMHASH = {"shingle_words": 3, "max_distance": 2}
MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
PACKING = {"capacity": 1024, "end_id": 2}
TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its text ``statistics``."""
    return docs.select("doc_id", quality.statistics().alias("statistics"))


def train_quality_model(
    doc_stats: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit the quality classifier on deduplicated labels, excluding the holdout set."""
    train_labels = labels.select("doc_id", "quality").filter(~is_held_out()).distinct()
    return quality.fit_quality(doc_stats.join(train_labels, "doc_id"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every previously seen 100-byte substring and summarize the result per document."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    span_count = F.size("removed_spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each document chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), **PACKING
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and are linked by a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained on 80% of the labels."""
    doc_stats = staged(
        compute_document_statistics(read_table(spark, data_dir, "documents")),
        "text-statistics",
    )
    model = train_quality_model(doc_stats, read_table(spark, data_dir, "labels"))
    scored = doc_stats.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window that appears in an earlier document and summarize the result per document."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, on vectors quantized to steps of 1/256."""
    vectors = staged(
        quantize(read_table(spark, data_dir, "embeddings"), scale=256), "quantized"
    )
    return PivotIndex.build(vectors).top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, using a maximum Hamming distance of 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials. Return counts and a digest of the ``BASE_KINDS`` findings, and all spans.

    A span covers the pattern's full match, so for an assignment it includes the variable name.
    """

    def to_match_struct(finding: Column) -> Column:
        start = finding["start"] - finding["lead"]
        rank = F.array_position(F.lit(list(KINDS)), finding["kind"])
        text = F.concat_ws(":", finding["kind"], start, finding["end"])
        return F.struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: str | Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_match_struct))["text"], ","
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 40,
) -> DataFrame:
    """Rebalance the document files into shards of equal byte size, and return each document's shard and slot.

    The rewritten shards and a manifest of all shards are written to ``output_dir``, by default a new shared directory.
    """
    input_shards = Shards.of_table(spark, f"{data_dir}/documents.parquet")
    base_dir = output_dir or new_scratch_path(spark, "shards")
    balanced = reshard(input_shards, [1] * num_shards, f"{base_dir}/rewritten").shards
    balanced.save(f"{base_dir}/manifest")
    return balanced.read().select(
        "doc_id",
        row_size(F.col("text")).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size, capped at two epochs."""
    plan = repeat_rows(
        plan_mix(read_table(spark, data_dir, "documents"), **MIX), "rows"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
