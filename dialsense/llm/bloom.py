"""A blocked Bloom filter in plain columns: one 64-bit word per block of keys.

The filter is a table of a bounded number of words, so it can be broadcast
however many keys it holds. It never misses a key; with very many keys it only
lets more others pass, which an exact join afterwards removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that each key sets in its word, and the most words of a filter.
#: 2^18 words take about 10 MB as a broadcast table.
BITS_PER_KEY = 4
MOST_WORDS = 1 << 18


def _word(key: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bits(key: Column) -> Column:
    """The bits of a key within its word, from an independent hash."""
    mixed, mask = F.xxhash64(F.lit("bits"), key), F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftright(mixed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def flag_possible(rows: DataFrame, key: Column, keys: DataFrame, n_words: int = MOST_WORDS) -> DataFrame:
    """`rows` with a column `possible`: false where `key` is surely not in `keys`.

    `keys` has one column. A null key is in no filter.
    """
    listed = F.col(keys.columns[0])
    words = (keys.where(listed.isNotNull()).groupBy(_word(listed, n_words).alias("__word"))
             .agg(F.bit_or(_bits(listed)).alias("__held")))
    bits = _bits(key)
    return (rows.withColumn("__word", F.when(key.isNotNull(), _word(key, n_words)))
            .join(F.broadcast(words), "__word", "left")
            .withColumn("possible", F.coalesce(F.col("__held").bitwiseAND(bits) == bits, F.lit(False)))
            .drop("__word", "__held"))
