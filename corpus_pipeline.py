"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the dataset directory. Every stage except
the last preserves its input columns, including any extra ones. All stages return empty output for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from watchlake.llm.decontamination import drop_contaminated
from watchlake.llm.packing import pack_documents
from watchlake.llm.pii.redaction import redact_personal_data
from watchlake.llm.queries import read_corpus_table
from watchlake.llm.repetition import drop_repetitive
from watchlake.llm.simhash import drop_near_duplicates
from watchlake.scratch import drop_temp_tables, materialize_result, working_tables
from watchlake.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive and very short documents, including all those with null or empty text."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Rows with null text are unchanged."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed training sequence segments with token IDs and a checksum. Null text is treated as empty."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    temp_tables = []
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
        drop_temp_tables(*temp_tables)
        temp_tables = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    with working_tables():
        run(build_session("corpus-pipeline"), args.data_dir).write.parquet(
            args.output_dir
        )


if __name__ == "__main__":
    main()
