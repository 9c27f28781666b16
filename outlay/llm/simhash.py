"""Sliding-window SimHash fingerprints and Hamming distance indexing using Spark expressions."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    octet_length,
    posexplode,
    transform,
    when,
    xxhash64,
)

from outlay.llm.expressions import prevent_inlining

# With 2^k - 1 words, the top bit of a k-bit counter is the majority vote, and there are no ties.
WINDOW_SIZES = (3, 7, 15, 31)

# Short words occur in every window, so hashing them alone would make unrelated windows similar.
SHORT_WORD_BYTES = 4


def window_fingerprints(
    df: DataFrame, words: Column, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per word position ``at``, with the remaining word count in ``room``.

    Each ``simhash_<size>`` column is the bitwise majority of the hashes of the next ``size`` words.
    A short word is hashed with the next word, except at the last offset of any supported window
    size. All 64 bit positions are counted in parallel by bitwise adders, which Spark compiles.
    """

    def hash_word(word: Column, i: Column) -> Column:
        is_short = octet_length(word) <= SHORT_WORD_BYTES
        return xxhash64(word, when(is_short, get("voters", i + 1)))

    positions = (
        df.withColumn("voters", prevent_inlining(words))
        .withColumn("hashes", prevent_inlining(transform("voters", hash_word)))
        .select("*", posexplode("hashes").alias("at", "first_hash"))
    )
    exprs: dict[str, str] = {}
    fingerprints = {
        f"simhash_{size}": col(_count_bits(exprs, 0, size)[-1]) for size in sizes
    }
    bit_counts = positions.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in exprs.items()]
    )
    return bit_counts.select(
        *df.columns,
        "at",
        (F.size("hashes") - col("at")).alias("room"),
        *[fingerprint.alias(name) for name, fingerprint in fingerprints.items()],
    )


def block_keys(
    windows: DataFrame, sizes: Sequence[int], n_blocks: int, flipped_bits: int = 0
) -> DataFrame:
    """Return rows with ``size``, ``simhash`` and ``key`` for each block of each complete window.

    Two fingerprints within Hamming distance r differ by at most ``r // n_blocks`` bits in at least
    one block. If one side generates its keys with up to that many ``flipped_bits``, the two are
    guaranteed to share a key (Norouzi, Punjani and Fleet, CVPR 2012).
    """
    block_bounds = pairwise(64 * block // n_blocks for block in range(n_blocks + 1))
    probes = [
        f"struct({size} AS size, {_bit_mask(range(low, high))}L AS mask, {_bit_mask(flips)}L AS flips)"
        for low, high in block_bounds
        for size in sizes
        for n_flips in range(flipped_bits + 1)
        for flips in combinations(range(low, high), n_flips)
    ]
    cases = " ".join(f"WHEN {size} THEN simhash_{size}" for size in sizes)
    return (
        windows.selectExpr("*", f"inline(array({', '.join(probes)}))")
        .filter("size <= room")
        .withColumn("simhash", F.expr(f"CASE size {cases} ELSE 0 END"))
        .withColumn("key", F.expr("xxhash64((simhash ^ flips) & mask) ^ mask ^ size"))
    )


def _count_bits(exprs: dict[str, str], start: int, size: int) -> list[str]:
    """Add SQL to ``exprs`` that counts the set bits at each position across ``size`` hashes.

    Return the column names of the counter's binary digits, least significant first.
    """
    if size == 1:
        unigram_hash = f"xxhash64(get(voters, at + {start}))"
        feature_hash = f"nvl(get(hashes, at + {start}), 0)"
        exprs[f"hash_{start}"] = (
            unigram_hash if start + 1 in WINDOW_SIZES else feature_hash
        )
        return [f"hash_{start}"]
    half = size // 2
    left = _count_bits(exprs, start, half)
    right = _count_bits(exprs, start + half, half)
    (carry,) = _count_bits(exprs, start + size - 1, 1)
    digits = []
    for digit_index, (a, b) in enumerate(zip(left, right)):
        adder_id = f"{start}_{size}_{digit_index}"
        exprs[f"digit_{adder_id}"] = f"{a} ^ {b} ^ {carry}"
        exprs[f"carry_{adder_id}"] = f"({a} & {b}) | ({carry} & ({a} | {b}))"
        digits.append(f"digit_{adder_id}")
        carry = f"carry_{adder_id}"
    return [*digits, carry]


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)
