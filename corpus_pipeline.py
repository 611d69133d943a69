"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last only filter rows. See the operator each stage calls for how it handles null,
empty, long and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pressbox.llm.decontamination import drop_contaminated
from pressbox.llm.exact_dedup import drop_exact_duplicates
from pressbox.llm.packing import pack_documents
from pressbox.llm.quality import drop_low_quality
from pressbox.llm.queries import read_table
from pressbox.llm.simhash import drop_near_duplicates
from pressbox.sources.scratch import release_materialized, materialize


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on weak labels from the same corpus."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the first document in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in shared scratch storage and released once the next is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    """Run the pipeline on a directory of input tables and write the packing plan."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
