"""An upsert log for streaming results kept in plain Parquet.

Each micro-batch writes the rows it changed into a new folder,
``<table>/epoch=<id>/attempt=<unique>``; nothing is ever replaced or deleted.
A batch replayed after a failure writes the same rows again under a new
attempt, and a write that failed part-way leaves no committed files, so the
readers, which keep per key the row of the greatest version (an order column,
then the epoch), see every change exactly once in effect.  Compaction is a
plain batch job over the same rule.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(batch: DataFrame, table: str, epoch_id: int) -> None:
    """Write one micro-batch's changes into a folder of their own (never replacing)."""
    attempt = uuid.uuid4().hex[:12]
    batch.write.parquet(os.path.join(table, f"epoch={epoch_id}", f"attempt={attempt}"))


def current(spark: SparkSession, table: str, key: Sequence[str], order: Sequence[str],
            deleted: str | None = None) -> DataFrame:
    """Latest row per key by (order..., epoch); rows flagged ``deleted`` drop the key."""
    log = spark.read.parquet(table).drop("attempt")
    cols = [c for c in log.columns if c not in key]
    latest = log.groupBy(*key).agg(F.max(F.struct(*order, "epoch", *[c for c in cols if c not in order and c != "epoch"]))
                                   .alias("_v"))
    out = latest.select(*key, "_v.*").drop("epoch")
    if deleted:
        out = out.where(~F.col(deleted)).drop(deleted)
    return out
