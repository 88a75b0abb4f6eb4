"""rivulet: table and stream analytics jobs built on Spark DataFrames.

The library is a set of ``DataFrame -> DataFrame`` operators (parsing, filters,
joins, grouped and running aggregates, event-time windows, iteration) and the
jobs composed from them: name counts, people with locations, cab-ride reports,
monthly profit logs, clickstream analytics, even/odd routing, steps-to-ten
iteration and tick window sums.  Every job is a Spark plan; Python only builds it.
"""

__all__ = ["session", "operators", "sources", "sinks", "functions", "plans", "streaming", "jobs"]
