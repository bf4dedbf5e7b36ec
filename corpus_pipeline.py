"""Turn raw documents into packed training sequences: quality filtering, language ID, deduplication and packing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

The filtering stages preserve the input schema and do not modify rows. The first stage drops rows without usable
text, duplicate rows are kept only once, and an empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowtable.llm.language_id import drop_unidentified, fit_language_identifier
from flowtable.llm.near_duplicates import drop_near_duplicates
from flowtable.llm.quality import drop_low_quality
from flowtable.llm.queries import pack_for_training, read_table
from flowtable.plans.workspace import materialize
from flowtable.session import build_session


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the document labels and drop documents that match no known language."""
    return drop_unidentified(docs, fit_language_identifier(docs))


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80%, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_stage),
    ("language_id", language_stage),
    ("near_duplicates", near_duplicate_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a table of documents."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
