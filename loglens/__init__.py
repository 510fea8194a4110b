"""loglens: Spark-native analytics over web-server access logs.

The package turns raw access logs and the messages that replay them into
per-second request counts, geolocated and enriched with company names, and
into the tables behind a live traffic map, client rankings, weekly heat maps,
history rollups and company relationship graphs.  Every job is a composition of
DataFrame operations, so the same functions run in batch and in Structured
Streaming and scale out with the cluster.

Layout:

* ``loglens.functions``  column expressions (address masking, parsing, JSON)
* ``loglens.sources``    readers and writers for logs, topics, lookups, archives
* ``loglens.operators``  DataFrame -> DataFrame building blocks
* ``loglens.plans``      complete jobs over a folder of tables
* ``loglens.streaming``  the streaming jobs and their idempotent sinks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
