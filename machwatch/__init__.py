"""machwatch: equipment condition telemetry on Spark.

Sensor nodes on machines report temperature, humidity and sound. This package
turns those readings (from binary radio frames, upload requests, the reading
log or exported sheets) into cleaned, labelled readings, gap-filled hourly,
weekly, monthly and yearly rollups, live views, and random-forest models that
classify equipment condition — all as Spark DataFrame jobs that partition by
machine and time and stay inside the JVM wherever Spark has a built-in.

Layout:

* ``functions`` — column expressions (parsing, rules, calendar, binary decode).
* ``sources``   — readers and writers for the tables and stores.
* ``operators`` — DataFrame → DataFrame operators (rollups, live views, exports).
* ``ml``        — MLlib training, evaluation and scoring.
* ``streaming`` — Structured Streaming versions of the ingest and refresh jobs.
* ``plans``     — runnable jobs over a folder of tables, one per use case.
"""

from machwatch.schema import METRICS, STATS, STAT_COLUMNS, TIMEFRAMES

__all__ = ["METRICS", "STATS", "STAT_COLUMNS", "TIMEFRAMES"]
