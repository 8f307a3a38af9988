"""The corpus pipeline: from raw documents to packed training sequences.

Five stages follow each other. The first three drop documents: poor text, near copies of another
document, and texts that give away benchmark questions. The fourth masks personal data in what is
left, and the last packs it into sequences of token ids. Each stage reads what the one before it
wrote, so a stage that fails can be run again alone.

    spark-submit corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, near_duplicates, packing, personal_data, quality_classifier
from loglens.llm.membership import without_ids
from loglens.llm.storage import written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose perplexity under trusted text is above their language's limit."""
    return quality_classifier.keep_accepted(docs, _table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    leaks = decontamination.find_leaks(docs, _table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return without_ids(docs, "doc_id", written(leaks, "leaks"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).groupBy("sequence_id").count().summary().show()
