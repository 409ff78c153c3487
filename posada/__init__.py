"""posada: hotel-and-restaurant analytics on Spark.

The package turns the raw feeds of a hotel and restaurant group (guest
documents, bookings, menus, dishes, room and staff catalogues, topic
records and vehicle position reports) into typed lake tables and answers
business questions about them with the DataFrame API.

Layout:

* ``functions`` - column expressions shared by every job (strict date
  parsing, token splitting, lenient JSON decoding).
* ``sources`` - readers and writers for files, object stores, JDBC and
  topic records.
* ``operators`` - reusable DataFrame operators (array-membership join,
  deduplication, skew-safe pairing, ranking, graph components, checks).
* ``plans`` - the business questions and batch pipelines, one function per
  question taking DataFrames and returning a DataFrame.
* ``streaming`` - Structured Streaming ingest and stateful jobs.
* ``jobs`` - one entry point per question taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
