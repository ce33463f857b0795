"""starling: daily activity tables and reports from hourly code-hosting event archives, on Spark.

Layout:

- ``starling.functions``  declared schemas and column expressions (dates, hours, event classes);
- ``starling.sources``    archive files, archive lines held in tables, stored daily tables;
- ``starling.operators``  DataFrame-to-DataFrame operators: parsing, daily tables, reports,
  archive and delivery checks, approximate sketches, history merges;
- ``starling.plans``      jobs that read and write: publishing, the daily job, history refresh,
  the restartable incremental refresh;
- ``starling.streaming``  Structured Streaming jobs that keep tables current as files land;
- ``starling.catalog``    one ready-made query per report, over a folder of input tables.
"""

__version__ = "0.1.0"
