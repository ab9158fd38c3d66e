"""landfall: load pipe-delimited partner feeds into typed Avro datasets with Spark.

Feeds land as text files in one of three layouts (marker-tagged lines,
positional records, or a single header line).  Every step from raw text to a
typed Avro dataset is a DataFrame transformation built from Spark's built-in
expressions, so the work is planned by Catalyst and runs on the executors.

Sub-packages:

* ``functions``  column expressions: field splitting, record cutting, decoders,
  Avro schema resolution.
* ``operators``  DataFrame -> DataFrame steps: drop markers, skip headers,
  per-file trimming, field alignment, schema application.
* ``sources``    readers for the landing tables and raw text files, the Avro
  sink with failure-safe overwrite, compaction.
* ``plans``      end-to-end jobs and reports (ingest, quarantine, checks,
  delivery reconciliation, incremental loads, catalog runs).
* ``streaming``  Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
