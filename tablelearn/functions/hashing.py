"""Seeded key hashes for reproducible splits, folds and samples.

``H(salt, key)`` is the first eight hex digits of the MD5 of the text
``"salt:key"`` read as an unsigned integer.  It depends only on the key, so a
split made with it is the same whatever the partitioning, row order or engine:
the same value is computed in SQL by any engine with an MD5 function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(salt, key) -> Column:
    """H(salt, key) as a BIGINT column.  ``salt`` is a Python value or a column."""
    salt_col = salt if isinstance(salt, Column) else F.lit(str(salt))
    key_col = key if isinstance(key, Column) else F.col(key)
    text = F.concat(salt_col.cast("string"), F.lit(":"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_bucket(salt, key, modulus: int) -> Column:
    """H(salt, key) % modulus as an INT column (0 .. modulus - 1)."""
    return (key_hash(salt, key) % F.lit(int(modulus))).cast("int")
