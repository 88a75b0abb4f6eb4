"""Cab-ride reports from raw comma-separated ride lines.

A line containing the text ``,'null'`` (case-sensitive) is dropped before
parsing; it is a plain substring test, so ``'null'`` at the very start of a
line, with no comma before it, does not match.  The rest is split at every
comma (fields numbered from 0, empty and trailing fields kept); a line is
malformed when it has fewer than 8 fields or field 7 is not a strict 32-bit
integer.  Good lines give driver = field 3, pickup = field 5, destination =
field 6 and passengers = field 7; other fields are never parsed.  Text is
compared as written and repeated lines count each time.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import field, fields, is_strict_int32, strict_int32
from rivulet.operators.aggregates import mean_by, top_one
from rivulet.operators.running import DEFAULT_ROWS_PER_BLOCK, block_cut, running, running_max, spare_small_keys
from rivulet.sources.tables import read_table

NULL_MARKER = ",'null'"
MIN_FIELDS = 8
# Field positions in a ride line.
PICKUP_TIME_FIELD = 2
DRIVER_FIELD = 3
PICKUP_FIELD = 5
DESTINATION_FIELD = 6
PASSENGERS_FIELD = 7
FARE_FIELD = 4

AMOUNT_PATTERN = r"^[+-]?[0-9]{1,9}(\.[0-9]{1,2})?\z"
# Years start at 0001, and 24:00:00 is no time of day.
TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?!24)[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
REPORT_DIMENSIONS = {"pickup": PICKUP_FIELD, "driver": DRIVER_FIELD}


def classify(lines: DataFrame) -> DataFrame:
    """``(line_id, value, reason, parts)``; reason is null for a good line.

    ``null_marker`` for dropped lines, ``malformed`` for lines that do not parse.
    """
    parts = fields("value")
    pax = field(F.col("parts"), PASSENGERS_FIELD)
    reason = (F.when(F.col("value").contains(NULL_MARKER), F.lit("null_marker"))
              .when((F.size("parts") < MIN_FIELDS) | ~is_strict_int32(pax), F.lit("malformed")))
    return (lines.select("line_id", "value", parts.alias("parts"))
            .withColumn("reason", reason))


def typed_rides(lines: DataFrame) -> DataFrame:
    """``(line_id, driver, pickup, destination, passengers)`` for every good line.

    The marker test is a plain substring filter, pushed to the Parquet scan.
    """
    p = F.col("parts")
    good = (lines.filter(~F.col("value").contains(NULL_MARKER))
            .select("line_id", fields("value").alias("parts"))
            .filter((F.size(p) >= MIN_FIELDS) & is_strict_int32(field(p, PASSENGERS_FIELD))))
    return good.select(
        "line_id",
        field(p, DRIVER_FIELD).alias("driver"),
        field(p, PICKUP_FIELD).alias("pickup"),
        field(p, DESTINATION_FIELD).alias("destination"),
        strict_int32(field(p, PASSENGERS_FIELD)).alias("passengers"))


def rejected(lines: DataFrame) -> DataFrame:
    """``(line_id, value, reason)`` for every line the ride jobs leave out."""
    return classify(lines).filter(F.col("reason").isNotNull()).select("line_id", "value", "reason")


def passengers_by(rides: DataFrame, key: str, rides_name: str = "rides") -> DataFrame:
    """``(key, passengers, rides)``: exact passenger sum and ride count per key, one pass."""
    return rides.groupBy(key).agg(F.sum(F.col("passengers").cast("long")).alias("passengers"),
                                  F.count(F.lit(1)).alias(rides_name))


def top_by_passengers(rides: DataFrame, key: str) -> DataFrame:
    """``(key, passengers)``: the key with most passengers (not most rides).

    The smallest key wins ties.
    """
    return top_one(passengers_by(rides, key), "passengers", [key]).select(key, "passengers")


def mean_passengers(rides: DataFrame, key: str) -> DataFrame:
    """``(key, mean)``: passenger sum over ride count per key, as a double."""
    return mean_by(rides, [key], "passengers", "mean")


def mean_passengers_by_field(lines: DataFrame, field_index: int = DESTINATION_FIELD,
                             name: str = "destination") -> DataFrame:
    """Mean passengers per value of any chosen field of the good lines (default field 6)."""
    p = F.col("parts")
    good = (lines.filter(~F.col("value").contains(NULL_MARKER))
            .select(fields("value").alias("parts"))
            .filter((F.size(p) >= MIN_FIELDS) & is_strict_int32(field(p, PASSENGERS_FIELD)))
            .select(field(p, field_index).alias(name),
                    strict_int32(field(p, PASSENGERS_FIELD)).alias("passengers")))
    return mean_passengers(good, name)


def empty_runs(lines: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``(from_zone, to_zone, runs, drivers)``: moves without a passenger from a drop-off to the next pickup.

    A driver's rides are taken in order of pickup time, then line text; identical
    lines are one ride.  Needs the pickup time, not the passengers, so a line is
    left out here if it is short or its time is not a real one.  The ride before
    the first of a second comes from a running maximum, so a driver with very
    many rides is spread over tasks.
    """
    lines = lines.where(~F.col("value").contains(NULL_MARKER)).select("value")
    # Repeated and malformed lines can only make blocks smaller, so blocks are cut before these are taken out.
    cut = block_cut("at", lines.select(_as_number(field(fields("value"), PICKUP_TIME_FIELD)).alias("at")), rows_per_block)
    cut = spare_small_keys(cut, _timed_rides(lines), ["driver"])
    earlier = running(_timed_rides(lines.distinct()), ["driver"], "at", [running_max("earlier", F.struct("at", "value"))],
                      frame="before", cut=cut)
    # Zones are taken from the lines only now: the shuffle by driver needs the whole lines, but not the zones beside them.
    zones = earlier.select("driver", "at", "value", field(fields("value"), PICKUP_FIELD).alias("pickup"),
                           field(fields("value"), DESTINATION_FIELD).alias("destination"),
                           field(fields("earlier.value"), DESTINATION_FIELD).alias("earlier"))
    same_second = F.lag("destination").over(Window.partitionBy("driver", "at").orderBy("value"))
    moves = zones.withColumn("from_zone", F.coalesce(same_second, "earlier"))
    per_driver = (moves.where("from_zone <> pickup").groupBy("from_zone", F.col("pickup").alias("to_zone"), "driver")
                  .agg(F.count(F.lit(1)).alias("n")))
    return per_driver.groupBy("from_zone", "to_zone").agg(F.sum("n").alias("runs"), F.count(F.lit(1)).alias("drivers"))


def _as_number(time: Column) -> Column:
    return F.translate(time, "-T:", "").try_cast("long")


def _timed_rides(lines: DataFrame) -> DataFrame:
    """``(value, at, driver)`` of the lines that are long enough and have a real pickup time."""
    p, time = F.col("parts"), field(F.col("parts"), PICKUP_TIME_FIELD)
    return (lines.withColumn("parts", fields("value"))
            .where((F.size(p) >= MIN_FIELDS) & time.rlike(TIME_PATTERN) & time.try_cast("timestamp_ntz").isNotNull())
            .select("value", _as_number(time).alias("at"), field(p, DRIVER_FIELD).alias("driver")))


def empty_cab_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return empty_runs(read_table(spark, base_dir, "ride_lines"))


def measure_report(lines: DataFrame, measure_field: int = FARE_FIELD,
                   dimensions: Mapping[str, int] = REPORT_DIMENSIONS) -> DataFrame:
    """``(dimension, name, rides, total, mean)`` of a money field, per value of each dimension.

    ``dimensions`` maps the label of a dimension to its field.  A line without a
    proper amount in ``measure_field`` (at most nine digits, then at most two
    decimals) is left out; passengers are not looked at.  Sums are exact.
    """
    p = F.col("parts")
    amount = field(p, measure_field)
    good = (lines.filter(~F.col("value").contains(NULL_MARKER))
            .select(fields("value").alias("parts"))
            .filter((F.size(p) >= MIN_FIELDS) & amount.rlike(AMOUNT_PATTERN))
            .select(amount.cast("decimal(11,2)").alias("amount"), F.explode(F.array(*[
                F.struct(F.lit(label).alias("dimension"), field(p, index).alias("name"))
                for label, index in dimensions.items()])).alias("d")))
    return (good.groupBy("d.dimension", "d.name")
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("amount").cast("decimal(20,2)").alias("total"))
            .withColumn("mean", F.col("total").cast("double") / F.col("rides")))


def ride_report(rides: DataFrame) -> DataFrame:
    """``(report, name, total, mean)``: top destination, mean per pickup, mean per driver.

    One grouping-sets aggregate computes all three groupings in a single scan
    and shuffle.  Its rows are then tagged and reduced by a second, small
    aggregate: every pickup and driver row is a group of its own, while all
    destination rows form one group whose minimum of (bit-inverted total,
    name) is the destination with most passengers, smallest name on ties.
    No branch filters the grouping-sets result, so the optimizer cannot split
    it back into three scans.
    """
    g = (rides.groupingSets([["destination"], ["pickup"], ["driver"]],
                            "destination", "pickup", "driver")
         .agg(F.sum(F.col("passengers").cast("long")).alias("total"),
              F.count(F.lit(1)).alias("rides"),
              F.grouping_id().alias("gid")))
    # grouping_id bits follow (destination, pickup, driver); a set's own column is 0.
    gid = F.col("gid")
    report = (F.when(gid == 3, F.lit("top_destination"))
              .when(gid == 5, F.lit("pickup_mean")).otherwise(F.lit("driver_mean")))
    name = (F.when(gid == 3, F.col("destination"))
            .when(gid == 5, F.col("pickup")).otherwise(F.col("driver")))
    tagged = g.select(report.alias("report"), name.alias("name"), "total",
                      (F.col("total").cast("double") / F.col("rides")).alias("mean"))
    group = F.when(F.col("report") == "top_destination", F.lit(None)).otherwise(F.col("name"))
    best = (tagged.groupBy("report", group.alias("member"))
            .agg(F.min(F.struct(F.bitwise_not(F.col("total")).alias("rank"), "name", "total",
                                "mean")).alias("b")))
    return best.select(
        "report", F.col("b.name").alias("name"), F.col("b.total").alias("total"),
        F.when(F.col("report") == "top_destination", F.lit(None).cast("double"))
        .otherwise(F.col("b.mean")).alias("mean"))


def rejection_counts(lines: DataFrame) -> DataFrame:
    """``(reason, lines)``: how many lines each quarantine reason removed.

    Together with the good-line count this reconciles the input: good,
    dropped and malformed lines add up to every line.
    """
    return rejected(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ride_lines")


def rides_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_rides(_lines(spark, base_dir))


def ride_lines_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected(_lines(spark, base_dir))


def destination_passenger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers_by(typed_rides(_lines(spark, base_dir)), "destination")


def top_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_by_passengers(typed_rides(_lines(spark, base_dir)), "destination")


def top_driver_by_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_by_passengers(typed_rides(_lines(spark, base_dir)), "driver")


def trips_and_passengers_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = passengers_by(typed_rides(_lines(spark, base_dir)), "pickup", rides_name="trips")
    return t.select("pickup", "trips", "passengers")


def mean_passengers_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_passengers(typed_rides(_lines(spark, base_dir)), "pickup")


def mean_passengers_by_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_passengers(typed_rides(_lines(spark, base_dir)), "driver")


def mean_passengers_by_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_passengers_by_field(_lines(spark, base_dir), DESTINATION_FIELD, "destination")


def ride_rejection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejection_counts(_lines(spark, base_dir))


def cab_fare_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_report(_lines(spark, base_dir)).withColumnsRenamed(
        {"total": "total_fare", "mean": "mean_fare"})


def cab_ride_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ride_report(typed_rides(_lines(spark, base_dir)))


# --- reference SQL (DuckDB, over a view named ride_lines) ------------------------

_PARSED = """
parsed AS (
  SELECT line_id, value, string_split(value, ',') AS f FROM ride_lines),
checked AS (
  SELECT line_id, value, f,
         CASE WHEN contains(value, ',''null''') THEN 'null_marker'
              WHEN len(f) < 8 THEN 'malformed'
              WHEN NOT regexp_full_match(f[8], '[+-]?[0-9]+') THEN 'malformed'
              WHEN TRY_CAST(f[8] AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
                THEN 'malformed'
              ELSE NULL END AS reason
  FROM parsed),
rides AS (
  SELECT line_id, f[4] AS driver, f[6] AS pickup, f[7] AS destination,
         CAST(f[8] AS INTEGER) AS passengers
  FROM checked WHERE reason IS NULL)"""

RIDES_TYPED_SQL = f"""
WITH {_PARSED}
SELECT line_id, driver, pickup, destination, passengers FROM rides
"""

RIDE_LINES_REJECTED_SQL = f"""
WITH {_PARSED}
SELECT line_id, value, reason FROM checked WHERE reason IS NOT NULL
"""

DESTINATION_PASSENGER_TOTALS_SQL = f"""
WITH {_PARSED}
SELECT destination, CAST(sum(passengers) AS BIGINT) AS passengers,
       CAST(count(*) AS BIGINT) AS rides
FROM rides GROUP BY destination
"""

TOP_DESTINATION_SQL = f"""
WITH {_PARSED}
SELECT destination, CAST(sum(passengers) AS BIGINT) AS passengers
FROM rides GROUP BY destination ORDER BY passengers DESC, destination LIMIT 1
"""

TOP_DRIVER_BY_PASSENGERS_SQL = f"""
WITH {_PARSED}
SELECT driver, CAST(sum(passengers) AS BIGINT) AS passengers
FROM rides GROUP BY driver ORDER BY passengers DESC, driver LIMIT 1
"""

TRIPS_AND_PASSENGERS_BY_PICKUP_SQL = f"""
WITH {_PARSED}
SELECT pickup, CAST(count(*) AS BIGINT) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
FROM rides GROUP BY pickup
"""

MEAN_PASSENGERS_BY_PICKUP_SQL = f"""
WITH {_PARSED}
SELECT pickup, CAST(sum(passengers) AS DOUBLE) / count(*) AS mean FROM rides GROUP BY pickup
"""

MEAN_PASSENGERS_BY_DRIVER_SQL = f"""
WITH {_PARSED}
SELECT driver, CAST(sum(passengers) AS DOUBLE) / count(*) AS mean FROM rides GROUP BY driver
"""

MEAN_PASSENGERS_BY_DESTINATION_SQL = f"""
WITH {_PARSED}
SELECT destination, CAST(sum(passengers) AS DOUBLE) / count(*) AS mean
FROM rides GROUP BY destination
"""

RIDE_REJECTION_COUNTS_SQL = f"""
WITH {_PARSED}
SELECT reason, CAST(count(*) AS BIGINT) AS lines FROM checked
WHERE reason IS NOT NULL GROUP BY reason
"""

CAB_RIDE_REPORT_SQL = f"""
WITH {_PARSED}
(SELECT 'top_destination' AS report, destination AS name,
        CAST(sum(passengers) AS BIGINT) AS total, CAST(NULL AS DOUBLE) AS mean
 FROM rides GROUP BY destination ORDER BY total DESC, destination LIMIT 1)
UNION ALL
SELECT 'pickup_mean', pickup, CAST(sum(passengers) AS BIGINT),
       CAST(sum(passengers) AS DOUBLE) / count(*)
FROM rides GROUP BY pickup
UNION ALL
SELECT 'driver_mean', driver, CAST(sum(passengers) AS BIGINT),
       CAST(sum(passengers) AS DOUBLE) / count(*)
FROM rides GROUP BY driver
"""

CAB_FARE_REPORT_SQL = """
WITH split AS (SELECT string_split(value, ',') AS f FROM ride_lines WHERE NOT contains(value, ',''null''')),
good AS (
  SELECT f, CAST(f[5] AS DECIMAL(11,2)) AS fare FROM split
  WHERE len(f) >= 8 AND regexp_full_match(f[5], '[+-]?[0-9]{1,9}([.][0-9]{1,2})?')),
named AS (
  SELECT 'pickup' AS dimension, f[6] AS name, fare FROM good
  UNION ALL SELECT 'driver', f[4], fare FROM good)
SELECT dimension, name, count(*) AS rides, CAST(sum(fare) AS DECIMAL(20,2)) AS total_fare,
       CAST(sum(fare) AS DOUBLE) / count(*) AS mean_fare
FROM named GROUP BY dimension, name
"""

EMPTY_CAB_RUNS_SQL = """
WITH lines AS (
  SELECT DISTINCT value, string_split(value, ',') AS f FROM ride_lines WHERE NOT contains(value, ',''null''')),
rides AS (
  SELECT value, f[4] AS driver, f[6] AS pickup, f[7] AS destination, f[3] AS picked_up FROM lines
  WHERE len(f) >= 8 AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND f[3] >= '0001' AND try_strptime(f[3], '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
moves AS (SELECT driver, pickup, lag(destination) OVER (PARTITION BY driver ORDER BY picked_up, value) AS dropped FROM rides)
SELECT dropped AS from_zone, pickup AS to_zone, count(*) AS runs, count(DISTINCT driver) AS drivers
FROM moves WHERE dropped <> pickup GROUP BY dropped, pickup
"""
