"""Column expressions shared by the operators."""

from tablelearn.functions.hashing import key_hash, hash_bucket
from tablelearn.functions.ratios import ratio, ratio_or_zero

__all__ = ["key_hash", "hash_bucket", "ratio", "ratio_or_zero"]
