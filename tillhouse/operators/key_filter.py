"""Bloom filter joins that drop most non-matching rows from a large table before it is shuffled for a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BITMAP_WORDS = 1 << 20


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys_df``, plus a few false positives.

    Each key sets a bit in one of about a million 64-bit words, so at most that many rows are broadcast. With
    tens of millions of keys the false positive rate climbs, leaving the filtering to the downstream join.
    """
    return _bloom_join(df, keys_df, "semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the exact complement of ``bloom_semi_join``. No returned row has a key in ``keys_df``."""
    return _bloom_join(df, keys_df, "anti")


def _bloom_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    (key,) = keys_df.columns
    bitmap_df = keys_df.groupBy(_word_index(key).alias("_word")).agg(
        F.bit_or(_bit_mask(key)).alias("_bits")
    )
    is_bit_set = (_word_index(key) == F.col("_word")) & (
        _bit_mask(key).bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_bit_set, how)


def _word_index(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_MAX_BITMAP_WORDS))


def _bit_mask(key: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key), F.lit(64))
    )
