"""Shuffle-free prefiltering of rows that a join or ranking cannot affect."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.sizing import (
    allows_broadcast,
    fits_broadcast,
    is_small_table,
    max_bloom_filter_bytes,
)
from milepost.storage.scratch import materialize, materialize_unless_small

# Gives a false positive rate of about 1%.
_BITS_PER_KEY = 12
_WORDS_PER_BLOCK = 32


class Sieve:
    """An approximate key membership filter, bounded in size to fit on every executor.

    Small key sets are broadcast as hashes and larger ones as a Bloom filter. Both allow false
    positives but no false negatives, so an exact operation on the candidates gives an exact
    result. If broadcasts are disabled in the session, every row is a candidate.
    """

    def __init__(self, hashes: DataFrame):
        """Build the filter from the distinct `xxhash64` values of the keys."""
        self.hashes = materialize_unless_small(hashes.toDF("_known"))
        self._known, self._blocks = self.hashes, 0
        if allows_broadcast(hashes.sparkSession) and not fits_broadcast(self.hashes):
            size_bytes = min(
                self.hashes.count() * _BITS_PER_KEY / 8,
                max_bloom_filter_bytes(hashes.sparkSession),
            )
            self._blocks = max(1, ceil(size_bytes / 8 / _WORDS_PER_BLOCK))
            self._known = materialize(self._bloom_filter())

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[Column | str]) -> "Sieve":
        """Build a filter from all keys in `df`."""
        return cls(df.select(F.xxhash64(*key)).distinct())

    @classmethod
    def of_repeated(cls, df: DataFrame, key: Sequence[Column | str]) -> "Sieve":
        """Build a filter from the duplicate keys in `df`, shuffling only key hashes."""
        counts_df = df.groupBy(F.xxhash64(*key).alias("_hash")).count()
        return cls(counts_df.where("count > 1").select("_hash"))

    def split(
        self, df: DataFrame, key: Sequence[Column | str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate matches and definite non-matches. Matching is null-safe.

        Key types must match those used to build the filter. Each output scans `df` separately.
        """
        if not allows_broadcast(self.hashes.sparkSession):
            return df, df.limit(0)
        hashed_df = df.withColumn("_sifted", F.xxhash64(*key))
        might_contain = F.col("_sifted") == F.col("_known")
        if self._blocks:
            block, word, mask = self._place("_sifted")
            might_contain = (block == F.col("_block")) & (
                F.get("_words", word).bitwiseAND(mask) == mask
            )
        candidates_df, unmatched_df = (
            hashed_df.join(F.broadcast(self._known), might_contain, how).drop("_sifted")
            for how in ("semi", "anti")
        )
        return candidates_df, unmatched_df

    def _bloom_filter(self) -> DataFrame:
        block, word, mask = self._place("_known")
        words = (
            F.expr(f"bit_or(if(word = {n}, bits, 0))") for n in range(_WORDS_PER_BLOCK)
        )
        # Map-side aggregation would make every task shuffle a full-size filter.
        return (
            self.hashes.withColumn("_block", block)
            .repartition("_block")
            .select("_block", word.alias("word"), mask.alias("bits"))
            .groupBy("_block")
            .agg(F.array(*words).alias("_words"))
        )

    def _place(self, hash_col: str) -> tuple[Column, Column, Column]:
        """Derive the block index, word index and four mask bits from disjoint parts of a hash."""
        bits = (
            F.expr(f"shiftleft(1L, int(shiftright({hash_col}, {6 * n}) & 63))")
            for n in range(4)
        )
        word = F.pmod(F.shiftright(hash_col, 24), F.lit(_WORDS_PER_BLOCK)).cast("int")
        block = F.pmod(F.shiftright(hash_col, 32), F.lit(self._blocks))
        return block, word, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether building a prefilter is cheaper than shuffling all of `df`."""
    return allows_broadcast(df.sparkSession) and not is_small_table(df)


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before a join, dropping most rows with no match in `other_df`."""
    return (
        Sieve.of(other_df, key).split(df, key)[0] if should_use_bloom_filter(df) else df
    )
