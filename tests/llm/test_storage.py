"""Stored tables and what their writing hands to Python."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from vitrine.llm import storage


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    before = spark.conf.get(storage.BATCH_KEY)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = storage.store(texts.mapInArrow(sizes, "rows long, size long")).collect()
    assert sum(r.rows for r in found) == 3000 and max(r["size"] for r in found) < 5 << 20
    assert spark.conf.get(storage.BATCH_KEY) == before
