"""Lines of a stream once each, with a state that does not grow with them."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from spendscope.streaming.line_intervals import first_arrivals, outside, with_numbers


def test_intervals_hold_the_numbers_added():
    rng, seen, held = random.Random(5), np.empty((0, 2), dtype=np.int64), set()
    for _ in range(200):
        numbers = np.array(sorted({rng.randint(0, 300) for _ in range(rng.randint(1, 12))}))
        new = outside(numbers, seen)
        assert new.tolist() == [n not in held for n in numbers.tolist()]
        if new.any():
            seen = with_numbers(seen, numbers[new][::-1])
            held.update(numbers.tolist())
        assert [n for a, b in seen.tolist() for n in range(a, b)] == sorted(held)
        assert all(a[1] < b[0] for a, b in zip(seen.tolist(), seen.tolist()[1:]))


def test_lines_that_come_again_are_left_out(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    table = lambda a, b: spark.range(a, b).selectExpr("IF(id % 2 = 0, 'even', 'odd') AS source_file", "CAST(id AS INT) AS line_no", "IF(id % 3 = 0, NULL, 'x') AS Notes")
    for drop in (table(0, 500), table(300, 900), table(0, 20).unionByName(table(890, 910)), table(0, 910)):
        drop.unionByName(drop.limit(5)).write.mode("append").parquet(landing)
        lines = spark.readStream.schema("source_file string, line_no int, Notes string").parquet(landing)
        stream = first_arrivals(lines).writeStream.option("checkpointLocation", os.path.join(scratch, "progress"))
        stream.trigger(availableNow=True).format("parquet").option("path", out).start().awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 910 == got.select("source_file", "line_no").distinct().count()
    assert got.filter(F.col("Notes").isNull()).count() == 304
