"""Blocked Bloom filter for testing rows against a large key set without a shuffle.

Each key sets a few bits in one word of a bounded-size broadcast table. There are no false negatives.
The false positive rate grows with the number of keys, but rows with equal keys always get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def build_bloom_filter(keys_df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from 64-bit key hashes. It has at most one row per key and at most `WORDS` rows."""
    return keys_df.groupBy(_word(key_hash).alias("_word")).agg(
        F.bit_or(_bits(key_hash)).alias("_bits")
    )


def passing(rows: DataFrame, bloom_filter: DataFrame, key_hash: Column) -> DataFrame:
    """Return the rows whose key may be in the Bloom filter."""
    return _join_bloom_filter(rows, bloom_filter, key_hash, "left_semi")


def filter_definite_misses(
    rows: DataFrame, bloom_filter: DataFrame, key_hash: Column
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter."""
    return _join_bloom_filter(rows, bloom_filter, key_hash, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    all_bits_set = _bits(key_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    return rows.join(
        F.broadcast(bloom_filter),
        (_word(key_hash) == F.col("_word")) & all_bits_set,
        how,
    )


def _word(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 32) % WORDS


def _bits(key_hash: Column) -> Column:
    one = F.lit(1).cast("bigint")
    first, second, third = (
        F.call_function("shiftleft", one, _bit_position(key_hash, i)) for i in range(3)
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _bit_position(key_hash: Column, place: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * place).bitwiseAND(63).cast("int")
