"""Deterministic pseudo-random values derived from row keys, independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, cos, lit, log, md5, sqrt, substring

# Seed for the standard train/test split.
DEFAULT_SEED = 2615


def _hash_32_bits(key: Column, seed: int | str) -> Column:
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_percent(key: Column, seed: int | str = DEFAULT_SEED) -> Column:
    """Return a bucket in 0-99: the first 8 hex digits of the MD5 of ``seed:key``, modulo 100."""
    return _hash_32_bits(key, seed) % 100


def hash_uniform(key: Column, seed: int | str) -> Column:
    """Return a uniform sample strictly between 0 and 1, independent across seeds."""
    return (_hash_32_bits(key, seed) + 0.5) / 2.0**32


def hash_normal(key: Column, seed: int | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log(hash_uniform(key, f"{seed}:radius")))
    return radius * cos(2 * math.pi * hash_uniform(key, f"{seed}:angle"))
