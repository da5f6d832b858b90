"""eventide: keyed event analytics on Spark.

A library of DataFrame -> DataFrame operators and named jobs for keyed event
data: sliding-window leaderboards, count windows, running aggregates,
changelogs, per-key state, unique-visitor counting, word counts and line
cleaning, for both batch tables and Structured Streaming.

Layout:

- ``sources``   typed readers for the raw tables (behaviour log, sensor lines,
                message-topic dumps, text lines, score tables)
- ``functions`` column expressions (field parsing, string hashing, time helpers)
- ``operators`` reusable DataFrame operators (ranking, windows, keyed scans,
                changelogs, bitmaps, upserts)
- ``plans``     the named jobs, each ``(spark, base_dir) -> DataFrame``
- ``streaming`` continuous versions of the jobs (per-batch state tables, runners)
- ``sinks``     table, search-index and JDBC writers
"""

__version__ = "0.1.0"
