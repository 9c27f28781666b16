import random
from collections import Counter, defaultdict
from statistics import mean

from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from outlay.llm.expressions import prevent_inlining
from outlay.llm.fingerprints import (
    as_hex,
    fingerprint_documents,
    likeness,
    order_minhash,
)
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    get_physical_plan,
    generate_text,
    words,
)


def chained_hash(*parts):
    """Return the upper 32 bits of Spark's xxhash64 over multiple values."""
    hashed = 42
    for part in parts:
        hashed = xxh64_intdigest(part, hashed)
    return hashed >> 32


def brute_force_tuples(text):
    tokens = text.encode().split()
    kmer_counts = Counter()
    slots = defaultdict(list)
    for pos in range(len(tokens)):
        rank = kmer = chained_hash(*tokens[pos : pos + 2])
        if kmer_counts[kmer]:
            signed_bytes = (kmer - (kmer >> 31 << 32)).to_bytes(
                8, "little", signed=True
            )
            rank = chained_hash(
                signed_bytes, (kmer_counts[kmer] - 1).to_bytes(4, "little")
            )
        kmer_counts[kmer] += 1
        slots[rank >> 26].append((rank, pos))
    return {
        slot: [rank for rank, _ in sorted(sorted(kmers)[:2], key=lambda kmer: kmer[1])]
        for slot, kmers in slots.items()
    }


def compute_similarities(spark, pairs, **minhash_kwargs):
    pairs_df = table(spark, "a string, b string", pairs).repartition(1)
    fingerprints_df = pairs_df.select(
        [
            prevent_inlining(order_minhash(pairs_df[c], **minhash_kwargs)).alias(c)
            for c in "ab"
        ]
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            likeness(fingerprints_df.a, fingerprints_df.b)
        ).collect()
    ]


def test_similarity_matches_brute_force_and_decreases_with_edits(spark):
    texts = [
        generate_text(400, 1),
        f"{generate_text(20, 2)} " * 20,
        generate_text(9, 3) + " a b" * 200,
    ]
    pairs = [
        (text, replace_words(text, edits, edits))
        for edits in (0, 4, 30, 150)
        for text in texts
    ]
    expected = []
    for a, b in (map(brute_force_tuples, pair) for pair in pairs):
        expected.append(
            mean(a.get(slot) == b.get(slot) for slot in a.keys() | b.keys())
        )
    assert compute_similarities(spark, pairs) == expected
    assert 1 == expected[0] > expected[3] > expected[6] > expected[9]


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    original = words(2000, 1)
    shuffled = random.Random(0).sample(original, len(original))
    pairs = [
        (" ".join(original), " ".join(variant)) for variant in (shuffled, original * 3)
    ]
    reordered_similarity, repeated_similarity = compute_similarities(spark, pairs, k=1)
    assert 0.3 < reordered_similarity < 0.7
    assert repeated_similarity < 0.3


def test_character_kmers_compare_texts_without_spaces(spark):
    text = "".join(words(300, 1, "east"))
    assert compute_similarities(spark, [(text, f"x{text}")], k=8, unit="(?s).")[0] > 0.9


def test_fingerprints_are_deterministic_and_empty_for_texts_without_words(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1), "again " * 100_000] * 2
    docs_df = documents(spark, texts, ids=[None] * len(texts)).withColumn(
        "fingerprint", lit(1)
    )
    result_df = fingerprint_documents(docs_df).select(
        "text", as_hex(col("fingerprint"))
    )
    row_counts = Counter(map(tuple, result_df.collect()))
    assert set(row_counts.values()) == {2}
    assert {text for text, fingerprint in row_counts if not fingerprint} == set(
        EDGE_CASE_TEXTS[:3]
    )
    assert compute_similarities(spark, [(None, ""), ("", "word")]) == [1.0, 0.0]
    assert fingerprint_documents(docs_df.limit(0)).isEmpty()
    assert "Python" not in get_physical_plan(result_df)
