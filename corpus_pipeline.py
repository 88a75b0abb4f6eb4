"""Turn raw documents into packed training sequences, one stage after the other.

Toxic documents go, then all but one of each group of near duplicates, then passages that repeat
across the rest, then secrets. What is left is packed into sequences. Every stage is written as
Parquet and read again, so a failure costs one stage and its output can be looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import table
from rivulet.llm.near_duplicates import without_near_duplicates
from rivulet.llm.packing import pack_documents
from rivulet.llm.repeated_text import without_repeats
from rivulet.llm.secret_scan import without_secrets
from rivulet.llm.toxicity import without_toxic
from rivulet.session import scratch_path


def counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the number of characters brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that read as toxic."""
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that occur elsewhere; the documents stay."""
    return counted(without_repeats(docs, as_text=True, kept_as="_kept", removed_as="_removed")
                   .withColumn("text", F.col("_kept")), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return counted(without_secrets(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a folder and return the packing."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
