"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the input data directory.
All but the last preserve the document columns. Stages that are evaluated lazily in Python workers
first reduce the session's Arrow batch size. To run the full pipeline::

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage handles text of any length without truncation, treats null text as empty, and returns
empty output for empty input. Null ids and sources sort last, and extra columns pass through until
packing, regardless of their names. Deduplication collapses duplicate rows; every other stage treats
them identically, and copies created by upsampling keep the original id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import jobs
from airledger.llm.mixing import mix_sources
from airledger.llm.packing import assemble_sequences, pack_documents
from airledger.llm.quality import filter_by_quality
from airledger.llm.secret_scan import redact_secrets
from airledger.llm.simhash import drop_near_duplicates
from airledger.llm.tokens import resolve_tokenizer_path
from airledger.session import ARROW_BATCH_LIMIT, get_session
from airledger.sources.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality documents."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    model = jobs.train_quality_model(
        jobs.compute_document_statistics(docs), jobs.read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model, jobs.QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **jobs.SIMHASH)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and update ``n_chars`` for the modified documents."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return mix_sources(docs, **jobs.MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's sequence position, token ids and their checksum."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(jobs.TOKENIZER), **jobs.PACKING
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each intermediate result and deleting it once the next stage completes."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in STAGES[:-1]:
            previous_docs, docs = docs, workspace.stage(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return workspace.keep(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write the assembled sequences."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
