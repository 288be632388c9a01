"""The dashboard aggregates kept current from order exports arriving as streams.

Sources are folders that receive Parquet files (one per arriving slice of a
table).  Aggregates live in Spark's checkpointed state store, so a restart
from the checkpoint neither loses nor double-counts rows.  Results are
written through an idempotent per-batch sink (see :mod:`vitrine.streaming.sinks`).
"""
