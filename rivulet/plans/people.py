"""People joined with their recorded locations.

Inputs: ``people(person_id, name)`` and ``locations(person_id, state)``.  An
inner equality join on ``person_id`` gives one row per matching pair, so
repeated ids on either side multiply; ids on one side only give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import inner_join
from rivulet.sources.tables import read_table


def with_location(people: DataFrame, locations: DataFrame,
                  strategy: str = "broadcast_left") -> DataFrame:
    """``(id, name, state)`` for every matching (person, location) pair, nulls kept.

    The people side is the hash-table (build) side when it is proven small;
    otherwise the optimizer picks a shuffled join (see :func:`inner_join`).
    """
    joined = inner_join(people.select("person_id", "name"),
                        locations.select("person_id", "state"), ["person_id"],
                        strategy=strategy)
    return joined.select(F.col("person_id").alias("id"), "name", "state")


def count_by_state(people: DataFrame, locations: DataFrame) -> DataFrame:
    """``(state, pairs, people)``: joined pairs and distinct people per state.

    Both sides are reduced before the join: people to a row count per id,
    locations to a row count per (id, state).  The pair count per state is
    then the sum of the products, and because each (id, state) is one row
    after the join, counting rows counts distinct people.  The multiplied join
    is never materialised and no distinct aggregate is needed.  A null state
    is a group of its own.
    """
    per_person = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("np"))
    per_place = locations.groupBy("person_id", "state").agg(F.count(F.lit(1)).alias("nl"))
    joined = per_place.join(per_person, "person_id", "inner")
    return joined.groupBy("state").agg(
        F.sum(F.col("np") * F.col("nl")).alias("pairs"),
        F.count(F.lit(1)).alias("people"))


def directory(people: DataFrame, locations: DataFrame) -> DataFrame:
    """``(person_id, names, states, joined_rows)``: all that is on record under each id of either table.

    The distinct names and states are sorted and leave out nulls.  ``joined_rows``
    is what the inner join gives for the id: 0 if a table lacks it, and more than
    one if rows repeat.  Both tables are reduced to one row per id before they meet.
    """
    def recorded(rows: DataFrame, value: str, name: str, count: str) -> DataFrame:
        return rows.groupBy("person_id").agg(F.array_sort(F.collect_set(value)).alias(name),
                                             F.count(F.lit(1)).alias(count))

    none = F.array().cast("array<string>")
    both = recorded(people, "name", "names", "np").join(
        recorded(locations, "state", "states", "nl"), "person_id", "full")
    return both.select("person_id", F.coalesce("names", none).alias("names"), F.coalesce("states", none).alias("states"),
                       F.coalesce(F.col("np") * F.col("nl"), F.lit(0)).alias("joined_rows"))


def people_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return directory(read_table(spark, base_dir, "people"), read_table(spark, base_dir, "locations"))


def people_with_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_location(read_table(spark, base_dir, "people"),
                         read_table(spark, base_dir, "locations"))


def people_count_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_by_state(read_table(spark, base_dir, "people"),
                          read_table(spark, base_dir, "locations"))


# --- reference SQL (DuckDB, over views named people and locations) ---------------

PEOPLE_WITH_LOCATION_SQL = """
SELECT p.person_id AS id, p.name, l.state
FROM people p JOIN locations l ON p.person_id = l.person_id
"""

PEOPLE_COUNT_BY_STATE_SQL = """
SELECT l.state, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(DISTINCT p.person_id) AS BIGINT) AS people
FROM people p JOIN locations l ON p.person_id = l.person_id
GROUP BY l.state
"""

PEOPLE_DIRECTORY_SQL = """
WITH p AS (SELECT person_id, count(*) AS n, list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)) AS names
           FROM people GROUP BY person_id),
l AS (SELECT person_id, count(*) AS n, list_sort(list(DISTINCT state) FILTER (state IS NOT NULL)) AS states
      FROM locations GROUP BY person_id)
SELECT person_id, coalesce(names, []) AS names, coalesce(states, []) AS states, coalesce(p.n * l.n, 0) AS joined_rows
FROM p FULL JOIN l USING (person_id)
"""
