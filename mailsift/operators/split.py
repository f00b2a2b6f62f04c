"""Reproducible train/test split by hashing a row key.

``randomSplit`` assigns rows by position within partitions, so the same seed
gives different sets when the partitioning changes.  Hashing a key instead
makes the split a pure function of the data: bucket = first 8 hex digits of
``md5("<seed>:<key>")`` as an unsigned integer, modulo 100; buckets below the
train percentage are train.  Rows sharing a key always land together, and the
split is a projection, so it costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.config import SPLIT_SEED, TRAIN_PERCENT


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def split_set(key: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """``'train'`` or ``'test'`` for a row key."""
    return F.when(split_bucket(key, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def assign_split(df: DataFrame, key: str = "file", seed: int = SPLIT_SEED,
                 train_percent: int = TRAIN_PERCENT, set_col: str = "set") -> DataFrame:
    return df.withColumn(set_col, split_set(F.col(key), seed, train_percent))


def split_train_test(df: DataFrame, key: str = "file", seed: int = SPLIT_SEED,
                     train_percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint, about ``train_percent`` / rest, not stratified."""
    bucket = split_bucket(F.col(key), seed)
    return df.where(bucket < train_percent), df.where(~(bucket < train_percent))
