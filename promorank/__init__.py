"""promorank: wholesale promotion analytics and offer ranking on Apache Spark.

Subpackages:
  sources    typed scans, ingestion, integrity checks and sinks
  functions  shared column expressions
  operators  DataFrame -> DataFrame building blocks (features, retrieval, ranking, ...)
  plans      jobs over a folder of tables, and the daily recommendation run
  streaming  Structured Streaming ingest and counters
"""
