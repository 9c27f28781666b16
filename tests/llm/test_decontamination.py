import random
from collections import Counter
from math import ceil, log1p

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from outlay.llm.decontamination import benchmark_matches, drop_contaminated
from outlay.llm.simhash import (
    SHORT_WORD_BYTES,
    WINDOW_SIZES,
    block_keys,
    window_fingerprints,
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


def benchmark(spark, items):
    return table(spark, "item_id long, text string", list(items))


def shingles(text):
    tokens = text.lower().split()
    return set(zip(tokens, tokens[1:], tokens[2:]))


@pytest.mark.parametrize("index_rows_per_pass", [2_000_000, 20_000])
def test_injected_item_similarities_match_brute_force(spark, index_rows_per_pass):
    template = "read the question and choose one answer"
    items = [generate_text(size, size) for size in (7, 14, 15, 30, 31, 50, 120)]
    items += [f"{template} {generate_text(8, seed)}" for seed in range(200, 205)]
    injected = [
        *items,
        items[5].upper(),
        replace_words(items[6], 5, 1),
        " ".join(items[6].split()[40:]),
        " ".join(items[6].split()[:30]),
        " ".join([*items[5].split()[:25], "two more", *items[5].split()[25:]]),
        items[2].replace(items[2].split()[7], "changed"),
        template,
    ]
    texts = [
        f"{generate_text(n, 500 + n)} {passage} {generate_text(n, 600 + n)}"
        for n, passage in enumerate(injected)
    ]
    texts += [f"{generate_text(60_000, 9)} {items[3]} {items[4]}", *EDGE_CASE_TEXTS]

    item_frequency = Counter(shingle for item in items for shingle in shingles(item))

    def sum_idf_weights(shingle_set):
        return sum(
            ceil(1000 * log1p(len(items) / item_frequency[shingle]))
            for shingle in shingle_set
        )

    expected = {
        (doc_id, item_id): similarity
        for doc_id, doc_shingles in enumerate(shingles(text or "") for text in texts)
        for item_id, item_shingles in enumerate(map(shingles, items))
        if (
            similarity := sum_idf_weights(doc_shingles & item_shingles)
            / sum_idf_weights(item_shingles)
        )
        >= 0.5
    }
    matches_df = benchmark_matches(
        documents(spark, texts),
        benchmark(spark, enumerate(items)),
        index_rows_per_pass=index_rows_per_pass,
    )
    assert {row[:2]: row.similarity for row in matches_df.collect()} == pytest.approx(
        expected
    )
    assert "Python" not in get_physical_plan(matches_df)


def test_detects_heavily_edited_copies_at_or_above_threshold(spark):
    items = [
        [f"item{n}word{pos}" for pos in range(size)]
        for n, size in enumerate(range(7, 70, 3))
    ]
    copies = [
        " ".join(
            "changed" if pos % stride == stride - 1 else word
            for pos, word in enumerate(item)
        )
        for item in items
        for stride in (5, 6, 7, 8)
    ]
    texts = [
        f"{generate_text(n, n)} {copy} {generate_text(20, n)}"
        for n, copy in enumerate(copies)
    ]
    items = [" ".join(item) for item in items]
    expected = {
        (doc_id, item_id): similarity
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, items))
        if (similarity := len(doc_shingles & item_shingles) / len(item_shingles)) >= 0.5
    }
    matches_df = benchmark_matches(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    assert {row[:2]: row.similarity for row in matches_df.collect()} == pytest.approx(
        expected
    )


def test_short_items_require_full_match(spark):
    items = [
        " ".join(f"item{size}word{pos}" for pos in range(size)) for size in range(1, 7)
    ]
    texts = [
        f"{generate_text(n, n)} {item.upper().replace(' ', ', ')}"
        for n, item in enumerate(items)
    ]
    texts += [f"{item}s {generate_text(9, 1)}" for item in items]
    matches_df = benchmark_matches(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    assert sorted(map(tuple, matches_df.collect())) == [(n, n, 1.0) for n in range(6)]


def test_drops_only_contaminated_rows_regardless_of_ids_and_extra_columns(spark):
    item = generate_text(20, 1)
    short_leak = generate_text(40, 2)
    clean = generate_text(40, 3)
    short_item = " ".join(short_leak.split()[:6])
    items = [(None, item), (None, item), (1, None), (2, ""), (3, short_item)]
    leak = item.replace(" ", ",\n")
    texts = [leak, leak, clean, clean, leak, None, short_leak]
    docs_df = documents(spark, texts, ids=[1, 1, 2, 2, None, 3, 4])
    conflicting_columns = dict.fromkeys(
        ["row", "words", "item", "at", "key"], lit("mine")
    )
    clean_df = drop_contaminated(
        docs_df.withColumns(conflicting_columns), benchmark(spark, items)
    )
    assert clean_df.columns == ["doc_id", "text", *conflicting_columns]
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3]


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    def hash_token(window_tokens, pos):
        hashed = xxh64_intdigest(window_tokens[pos].encode(), 42)
        is_paired = (
            len(window_tokens[pos]) <= SHORT_WORD_BYTES and pos + 1 not in WINDOW_SIZES
        )
        return (
            xxh64_intdigest(window_tokens[pos + 1].encode(), hashed)
            if is_paired
            else hashed
        )

    tokens = words(60, 1)
    words_df = table(spark, "words array<string>", [(tokens,)])
    for window in window_fingerprints(words_df, col("words"), WINDOW_SIZES).collect():
        for size in (size for size in WINDOW_SIZES if size <= window.room):
            hashes = [
                hash_token(tokens[window.at : window.at + size], pos)
                for pos in range(size)
            ]
            bits = [
                2 * sum(token_hash >> bit & 1 for token_hash in hashes) > size
                for bit in range(64)
            ]
            assert [window[f"simhash_{size}"] >> bit & 1 for bit in range(64)] == bits


@pytest.mark.parametrize(("radius", "blocks"), [(5, 3), (3, 4)])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius, blocks):
    rng = random.Random(0)
    originals = [rng.getrandbits(64) for _ in range(500)]
    perturbed = [
        bits ^ sum(1 << pos for pos in rng.sample(range(64), radius))
        for bits in originals
    ]

    def build_keys(fingerprints, flipped_bits):
        rows = [(pair_id, 7, bits - 2**63) for pair_id, bits in enumerate(fingerprints)]
        windows_df = table(spark, "pair int, room int, simhash_7 long", rows)
        return block_keys(windows_df, [7], blocks, flipped_bits).select("pair", "key")

    matched_df = build_keys(originals, radius // blocks).join(
        build_keys(perturbed, 0), ["pair", "key"]
    )
    assert matched_df.select("pair").distinct().count() == len(originals)
