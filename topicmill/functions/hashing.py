"""Seeded hash fractions: deterministic, partition-independent sampling and splitting.

``unit_hash(key, seed)`` reads the first 32 bits of MD5('<seed>:' + key) as an
unsigned integer and divides by 2**32, giving a value in [0, 1) that depends
only on the key. Filters on it are narrow (no shuffle), nest across thresholds
and give the same rows on any number of partitions or after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
TRAIN = "train"
TEST = "test"


def unit_hash(key: Column, seed: int) -> Column:
    """Fraction in [0, 1) from MD5 of ``'<seed>:' || key``; a null key counts as ''."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def split_label(key: Column, seed: int = 1, train_share: float = 0.8) -> Column:
    """'train' when ``unit_hash(key, seed) < train_share``, else 'test'."""
    return F.when(unit_hash(key, seed) < F.lit(float(train_share)), F.lit(TRAIN)).otherwise(F.lit(TEST))


def random_split_label(seed: int = 1, train_share: float = 0.8) -> Column:
    """Seeded random 'train'/'test' label per row, with probability ``train_share`` for 'train'.

    One pass and one draw per row, so every row lands in exactly one split
    (unlike two complementary samples). Draws depend on the input partitioning.
    """
    return F.when(F.rand(seed) < F.lit(float(train_share)), F.lit(TRAIN)).otherwise(F.lit(TEST))
