"""vitrine: e-commerce order analytics on Spark.

The library answers the questions a marketplace dashboard asks of its order
exports -- seller sales against review scores, payment approval times,
category review scores, delivery speed per city, monthly recency / frequency /
monetary (RFM) trends and k-means customer segments -- as DataFrame
transformations that Catalyst can optimise and run on any cluster.

Layout:

* ``vitrine.sources``   -- reading the five order tables (Parquet or CSV).
* ``vitrine.functions`` -- column expressions: time arithmetic, parsing,
  missing-value tokens, exact money sums.
* ``vitrine.operators`` -- single-purpose DataFrame -> DataFrame operators.
* ``vitrine.plans``     -- the composed dashboard reports and the jobs that
  persist them (publishing, backfills, incremental tables).
* ``vitrine.streaming`` -- the same aggregates kept current from streams.
* ``vitrine.jobs``      -- one ready-to-run job per query, taking a session
  and the folder that holds the tables.
"""

__version__ = "0.1.0"
