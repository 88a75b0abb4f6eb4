"""Fixed schemas for the jobs' inputs and readers that enforce them.

Inputs are read with an explicit schema, never inferred, so a job always sees
the same columns and a file that does not fit fails instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
])

PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])

LOCATIONS = T.StructType([
    T.StructField("person_id", T.LongType(), False),
    T.StructField("state", T.StringType(), True),
])

RIDE_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

TRANSACTIONS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("day", T.StringType(), True),
    T.StructField("month", T.StringType(), False),
    T.StructField("category", T.StringType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("profit", T.IntegerType(), False),
])

SITE_HITS = T.StructType([
    T.StructField("hit_id", T.LongType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("ip", T.StringType(), True),
    T.StructField("seen_at", T.TimestampType(), True),
    T.StructField("agent", T.StringType(), True),
    T.StructField("site", T.StringType(), False),
    T.StructField("path", T.StringType(), True),
])

TICKS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ms", T.LongType(), False),
    T.StructField("value", T.LongType(), False),
])

KEYED_TICKS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ms", T.LongType(), False),
    T.StructField("key", T.LongType(), False),
    T.StructField("value", T.LongType(), False),
])

NUMBER_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

SEEDS = T.StructType([
    T.StructField("seed_id", T.LongType(), False),
    T.StructField("value", T.LongType(), False),
])

SCHEMAS: dict[str, T.StructType] = {
    "name_lines": NAME_LINES,
    "people": PEOPLE,
    "locations": LOCATIONS,
    "ride_lines": RIDE_LINES,
    "transactions": TRANSACTIONS,
    "site_hits": SITE_HITS,
    "ticks": TICKS,
    "keyed_ticks": KEYED_TICKS,
    "number_lines": NUMBER_LINES,
    "seeds": SEEDS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its fixed schema.

    The schema is given to the reader, so Parquet footers are checked against
    it and only the columns a query uses are scanned (column pruning and filter
    pushdown still apply).
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a stream, whether it is one file or a folder of files."""
    # A file stream takes a single file only as a pattern; this one matches just the table.
    pattern = table_path(base_dir, name)[:-1] + "[t]"
    return spark.readStream.schema(SCHEMAS[name]).parquet(pattern)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line, without one ``\\r`` before its end.

    Text has no order column, so this suits order-free jobs (counts, joins,
    grouped reports).  Order-sensitive jobs read tables that carry their
    arrival order as a column.
    """
    lines = spark.read.schema("value STRING").option("lineSep", "\n").text(path)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def sequence(spark: SparkSession, first: int, last: int, name: str = "value",
             partitions: int | None = None) -> DataFrame:
    """The integers ``first`` to ``last``, both ends included, as one BIGINT column.

    Generated in parallel by ``spark.range`` (no data passes through the driver).
    """
    return spark.range(first, last + 1, 1, partitions).select(F.col("id").alias(name))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Header-less comma-separated file with a fixed schema.

    A row that does not fit the schema fails the read; quotes are not special.
    """
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("quote", "")
            .option("mode", "FAILFAST")
            .csv(path))
