"""weatherlake: weather and air-quality feed ELT on Apache Spark.

Daily JSON documents from a public weather API are fetched page by page,
validated, normalised and kept in a raw document table; Spark jobs then
flatten them into station/region/area dimensions, long measurement series
and forecast tables, keeping everything current with keyed upserts,
content-hash change detection and per-day status tracking.

Every operator is a DataFrame -> DataFrame function; I/O lives at the edges
(``weatherlake.sources``, ``weatherlake.lake``) and whole jobs are in
``weatherlake.plans`` and ``weatherlake.streaming``.
"""

__version__ = "0.1.0"
