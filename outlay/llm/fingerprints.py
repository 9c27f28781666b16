"""Order MinHash fingerprints, using only Spark expressions.

Standard MinHash treats a text as a set. Order MinHash tags each k-mer with its occurrence number
and hashes the lowest-ranked k-mers in text order, making it sensitive to both frequency and order.
Similarity therefore correlates with edit distance (Marçais, DeBlasio, Pandey and Kingsford,
Bioinformatics 2019). A single hash function assigns each k-mer to a slot and ranks it within that
slot (one-permutation hashing).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from outlay.llm.expressions import prevent_inlining, let, group_adjacent

# Each k-mer is packed into a long, with its hash in the high bits and its position in the low bits,
# so sorting needs no custom comparator.
_POSITION_MASK = 2**32 - 1
_TUPLE_BITS = 23
_MAX_SLOT_BITS = 8


def order_minhash(
    text: Column,
    k: int = 2,
    tuple_length: int = 2,
    slot_bits: int = 6,
    unit: str = r"\S+",
) -> Column:
    """Compute a fingerprint as a sorted array with one integer per non-empty slot.

    Each integer has the slot index in its high bits and the slot's tuple hash in its low bits.

    A k-mer is ``k`` consecutive matches of the regex ``unit``: words by default, or characters
    with ``(?s).``. Trailing k-mers are shorter. Each of the ``2 ** slot_bits`` slots keeps its
    ``tuple_length`` lowest-ranked k-mers. A null text, or one with no match, yields an empty array.
    """
    if not 1 <= slot_bits <= _MAX_SLOT_BITS or min(k, tuple_length) < 1:
        raise ValueError(
            f"Lengths must be positive, and slot_bits at most {_MAX_SLOT_BITS}"
        )

    def slot(kmer: Column) -> Column:
        return shiftrightunsigned(kmer, 64 - slot_bits)

    def build_kmers(units: Column) -> Column:
        def build_kmer(first: Column, position: Column) -> Column:
            following = [get(units, position + offset) for offset in range(1, k)]
            return _pack_kmer(xxhash64(first, *following), position)

        return transform(units, build_kmer)

    def take_smallest(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda kmer, i: ~slot(kmer).eqNullSafe(slot(get(ranked, i - tuple_length))),
        )

    def encode_slot(slot_kmers: Column) -> Column:
        in_text_order = sort_array(transform(slot_kmers, _swap_halves))
        hashed = F.hash(
            transform(in_text_order, lambda kmer: kmer.bitwiseAND(_POSITION_MASK))
        )
        slot_prefix = shiftleft(slot(slot_kmers[0]).cast("int"), _TUPLE_BITS)
        return slot_prefix.bitwiseOR(hashed.bitwiseAND(2**_TUPLE_BITS - 1))

    units = regexp_extract_all(coalesce(text, lit("")), lit(unit), 0)
    numbered = let(sort_array(let(units, build_kmers)), _number_occurrences)
    return sort_array(
        transform(
            group_adjacent(let(sort_array(numbered), take_smallest), slot), encode_slot
        )
    )


def fingerprint_documents(documents: DataFrame, **kwargs) -> DataFrame:
    """Add ``fingerprint``, the :func:`order_minhash` of each full text, without a shuffle."""
    fingerprint = order_minhash(col("text"), **kwargs)
    return documents.withColumn("fingerprint", prevent_inlining(fingerprint))


def likeness(a: Column, b: Column) -> Column:
    """Return the fraction of non-empty slots that match, or 1 if both fingerprints are empty."""
    slots = transform(concat(a, b), lambda entry: shiftright(entry, _TUPLE_BITS))
    similarity = try_divide(size(array_intersect(a, b)), size(array_distinct(slots)))
    return when(a == b, 1.0).otherwise(similarity)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    digits = transform(fingerprint, lambda entry: lpad(F.hex(entry), 8, "0"))
    return lower(array_join(digits, ""))


def _number_occurrences(kmers: Column) -> Column:
    """Rehash duplicates in sorted ``kmers`` by occurrence number; keep first occurrences as is."""

    def is_duplicate(kmer: Column, i: Column) -> Column:
        return _unpack_hash(kmer).eqNullSafe(_unpack_hash(get(kmers, i - 1)))

    def rehash(duplicates: Column) -> Column:
        return transform(
            duplicates,
            lambda kmer, i: _pack_kmer(
                xxhash64(_unpack_hash(kmer), i), kmer.bitwiseAND(_POSITION_MASK)
            ),
        )

    first_occurrences = F.filter(kmers, lambda kmer, i: ~is_duplicate(kmer, i))
    rehashed = transform(
        group_adjacent(F.filter(kmers, is_duplicate), _unpack_hash), rehash
    )
    return concat(first_occurrences, flatten(rehashed))


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, 32)


def _swap_halves(kmer: Column) -> Column:
    return shiftleft(kmer, 32).bitwiseOR(shiftrightunsigned(kmer, 32))
