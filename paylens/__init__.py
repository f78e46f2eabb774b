"""paylens: Spark-native analytics for payment transaction events.

The package ingests JSON payment events from a topic (or a dump of it),
validates and repairs them into a raw transaction table, derives a clean
table with latency and lateness, rolls it up per hour, and publishes the
hourly series as keyed dashboard documents. Everything is expressed with
DataFrames, Spark SQL expressions and Structured Streaming so that Catalyst
plans it and the work spreads over the cluster.

Layout:

* ``functions``  column expressions (time buckets, latency, payload decoding)
* ``sources``    table readers, versioned table writes and keyed upserts
* ``operators``  DataFrame -> DataFrame transforms and aggregates
* ``plans``      batch jobs that read tables from a folder and compose operators
* ``streaming``  Structured Streaming ingest and incremental aggregates
"""

__version__ = "0.1.0"
