"""Bloom filtering of candidate matches, so that the remaining rows can skip the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, shiftrightunsigned, xxhash64

from outlay.functions.columns import column
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import lookup

_HASH_COLUMN = "_hash"

# The upper 20 bits of the 40-bit hash select a word; three 6-bit fields select the bits to set.
_WORD_INDEX_SQL = f"shiftright({_HASH_COLUMN}, 20)"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {n}) & 63))" for n in (0, 6, 12)
)


class Sieve:
    """A Bloom filter on ``keys``, which may give false positives but never false negatives.

    Rows with equal keys get the same result, so an exact comparison of the candidates stays exact.
    The filter is broadcast and has at most about a million words. Its false positive rate is about
    5% at ten million values and approaches 100% from a hundred million.
    """

    def __init__(self, hashes_df: DataFrame, keys: Sequence[str]):
        grouped_by_word = hashes_df.groupBy(expr(_WORD_INDEX_SQL).alias("_word"))
        self._words = broadcast(
            materialize(grouped_by_word.agg(bit_or(expr(_BIT_MASK_SQL)).alias("_bits")))
        )
        self._keys = keys

    @classmethod
    def of_values(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from all key values in ``df``."""
        return cls(df.select(_hash(keys)), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from the duplicate keys in ``df``, shuffling only their hashes."""
        return cls(df.groupBy(_hash(keys)).count().filter("count > 1"), keys)

    @classmethod
    def of_shared(
        cls, df: DataFrame, smaller_df: DataFrame, keys: Sequence[str]
    ) -> "Sieve":
        """Build a filter from the keys in both DataFrames, shuffling at most their hashes."""
        hashes_df = df.select(_hash(keys))
        smaller_hashes_df = smaller_df.select(_hash(keys))
        return cls(lookup(hashes_df, smaller_hashes_df, [_HASH_COLUMN], "semi"), keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return candidate matches and non-matches. Each scans ``df``, and neither shuffles."""
        hashed_df = df.select("*", _hash(self._keys))
        probed_df = hashed_df.join(
            self._words, expr(f"_word = {_WORD_INDEX_SQL}"), "left"
        )
        is_candidate = expr(f"(_bits & ({_BIT_MASK_SQL})) <=> ({_BIT_MASK_SQL})")
        temp_columns = (_HASH_COLUMN, *self._words.columns)
        return probed_df.filter(is_candidate).drop(*temp_columns), probed_df.filter(
            ~is_candidate
        ).drop(*temp_columns)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return only the candidate matches from :meth:`split`."""
        return self.split(df)[0]


def _hash(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*map(column, keys)), 24).alias(_HASH_COLUMN)
