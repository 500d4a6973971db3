"""A replayed micro-batch adds no second copy of a change."""

from __future__ import annotations

import os
import tempfile

from tablelearn.streaming import upsert_log


def test_replayed_epoch_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-test-"), "log")
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "k long, v long, s string")
    upsert_log.write_epoch(first, table, 0)
    second = spark.createDataFrame([(1, 20, "c")], "k long, v long, s string")
    upsert_log.write_epoch(second, table, 1)
    upsert_log.write_epoch(second, table, 1)  # the same batch again after a restart
    got = sorted(tuple(r) for r in upsert_log.current(spark, table, ["k"], ["v"]).collect())
    assert got == [(1, 20, "c"), (2, 10, "b")]
