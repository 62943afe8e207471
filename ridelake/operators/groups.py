"""Join optimizations: salting for skewed keys and Bloom filtering to reduce shuffle volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BLOOM_FILTER_WORDS = 1 << 20


class SaltedGroups:
    """Salted join of group aggregates back to their rows, without shuffling a whole group to one partition.

    Each row gets one of 64 salts by hashing ``spread``. The aggregation records a group's salts in a bitmask,
    so its aggregates are replicated only for those salts, then joined on key and salt. Null keys never match.
    """

    def __init__(self, df: DataFrame, key: str, spread: str):
        self._key = key
        self._rows = df.withColumn("_salt", F.hash(spread).bitwiseAND(63))

    def totals(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result can be filtered or joined before calling ``attach``."""
        salt_mask = F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self._rows.groupBy(self._key).agg(salt_mask, *agg_exprs)

    def attach(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to a DataFrame derived from ``totals()`` on key and salt."""
        used_salts = F.expr(
            "explode(filter(sequence(0, 63), salt -> getbit(_salts, salt) = 1))"
        )
        salted_totals = totals.withColumn("_salt", used_salts).drop("_salts")
        return self._rows.join(salted_totals, [self._key, "_salt"], how).drop("_salt")


def flag_bloom_matches(
    df: DataFrame, lookup: DataFrame, num_keys: int | None = None
) -> DataFrame:
    """Add ``maybe_listed``, which is true for every row matching ``lookup`` and for some false positives.

    Uses a Bloom filter to avoid shuffling ``df``. The filter is broadcast as a table of at most 2**20 64-bit
    words regardless of the lookup's size, or fewer if its row count, ``num_keys``, is known to be small. The
    false positive rate degrades beyond roughly ten million keys.
    """
    size = (
        _MAX_BLOOM_FILTER_WORDS
        if num_keys is None
        else min(num_keys // 4 + 1, _MAX_BLOOM_FILTER_WORDS)
    )
    key_hash = F.xxhash64(*lookup.columns)
    word_index = F.shiftrightunsigned(key_hash, 18) % size
    one = F.lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.coalesce(
        F.col("_bits").bitwiseAND(bitmask) == bitmask, F.lit(False)
    )
    return probed.withColumn("maybe_listed", might_contain).drop("_word", "_bits")
