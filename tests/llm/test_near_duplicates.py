from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from outlay.llm.banding import candidate_groups
from outlay.llm.linking import link_within_groups
from outlay.llm.minhash import NARROW_BAND_LENGTH, MinHashScheme
from outlay.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_text


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))} - {()}


def brute_force_near_duplicates(texts):
    shingle_sets, component_ids = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_groups_match_brute_force_when_large_buckets_span_many_blocks(spark):
    base_text = generate_text(150, 1)
    chain_words = generate_text(400, 2).split()
    long_text = generate_text(60_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_words(base_text, seed % 9, seed) for seed in range(120)),
        *(" ".join(chain_words[pos : pos + 100]) for pos in range(0, 300, 10)),
        *(
            f"{generate_text(60, 4)} {generate_text(25, seed)}"
            for seed in range(100, 140)
        ),
        long_text,
        replace_words(long_text, 500, 5),
        "Four WORDS in\tall",
        "four words in all",
        "É differs from",
        "é differs from",
        numbered_words(0, 16),
        numbered_words(0, 13),  # Jaccard similarity 9/12: exactly at the threshold.
        numbered_words(1000, 1105),
        numbered_words(
            1000, 1079
        ),  # Jaccard similarity 75/101: just below the threshold.
    ]
    actual = near_duplicate_groups(documents(spark, texts), block_size=16).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(texts)


def test_keeps_one_row_per_group_regardless_of_ids_and_extra_columns(spark):
    text_a = generate_text(80, 1)
    text_b = generate_text(80, 2)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, replace_words(text_a, 1, 1)),
        (7, text_b),
        (7, None),
        (8, text_b),
    ]
    ids, texts = zip(*rows, (None, text_a), (None, None), (9, ""))
    conflicting_columns = dict.fromkeys(
        ["kept", "row", "payload", "count", "repeats"], lit("mine")
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, ids).withColumns(conflicting_columns)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *conflicting_columns]
    expected = [(5, text_a), (7, text_b), (9, ""), (None, text_a), (None, None)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_large_duplicate_group_yields_about_one_edge_per_document(spark):
    size = 3000
    members_df = table(
        spark, "group long, doc_id long, n_bytes int", [(0, n, 1) for n in range(size)]
    )
    payloads_df = members_df.select("doc_id", lit(b"x").alias("payload"))
    comparison_count = spark.sparkContext.accumulator(0)

    def make_match_all(_):
        return (
            lambda probe, candidates: comparison_count.add(len(candidates))
            or candidates
        )

    edges = link_within_groups(
        members_df, payloads_df, make_match_all, block_size=200
    ).collect()
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[b].add(a)
    assert [len(neighbour_ids) for neighbour_ids in neighbours.values()] == [size - 1]
    assert len(edges) <= comparison_count.value < 1.1 * size


def group_signatures(spark, signatures, crowd_size):
    rows = [(n, signature.tobytes()) for n, signature in enumerate(signatures)]
    signatures_df = table(spark, "doc_id long, signature binary", rows)
    groups = defaultdict(set)
    for group, doc_id in candidate_groups(
        signatures_df, MinHashScheme(), crowd_size
    ).collect():
        groups[group].add(doc_id)
    return list(groups.values())


def test_shared_boilerplate_does_not_create_oversized_groups(spark):
    scheme = MinHashScheme()
    boilerplate = generate_text(60, 1)
    texts = [
        f"{boilerplate} {generate_text(90, seed)}".encode() for seed in range(2, 3000)
    ]
    signatures = [scheme.signature(scheme.shingles(text)) for text in texts]
    bucket_sizes = Counter(
        (offset, signature[offset : offset + scheme.band_length].tobytes())
        for signature in signatures
        for offset in range(0, scheme.bands * scheme.band_length, scheme.band_length)
    )
    assert (
        max(map(len, group_signatures(spark, signatures, crowd_size=64)))
        <= 64
        < max(bucket_sizes.values())
    )


def test_groups_near_duplicates_whose_only_shared_bucket_is_oversized(spark):
    band_length = MinHashScheme().band_length
    signatures = np.random.default_rng(0).integers(2**16, size=(200, 256)).astype("<u2")
    is_shared = np.arange(256) % band_length > 0
    for duplicate, original in [(1, 0), *((n, 100) for n in range(101, 120))]:
        signatures[duplicate, is_shared] = signatures[original, is_shared]
    signatures[:, :band_length] = 0
    groups = group_signatures(spark, signatures, crowd_size=64)
    assert sorted(groups, key=min) == [{0, 1}, set(range(100, 120))]


def test_pairs_at_threshold_share_enough_narrow_bands():
    scheme = MinHashScheme()
    for start in range(0, 300_000, 1000):
        texts = [numbered_words(start, start + size).encode() for size in (104, 79)]
        a, b = (scheme.signature(scheme.shingles(text)) for text in texts)
        n_shared = (a == b).reshape(-1, NARROW_BAND_LENGTH).all(axis=1).sum()
        assert n_shared >= scheme.narrow_bands_shared


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    scheme = MinHashScheme()
    assert (1 - 0.75**scheme.band_length) ** scheme.bands <= 1e-6
    for start in range(0, 300_000, 1000):
        texts = [numbered_words(start, start + size).encode() for size in (104, 79, 44)]
        signatures = np.array(
            [scheme.signature(scheme.shingles(text)) for text in texts]
        )
        assert scheme.plausible(signatures, 0, np.array([1, 2])).tolist() == [1]


def test_higher_miss_probability_prunes_earlier():
    default_scheme = MinHashScheme()
    aggressive_scheme = MinHashScheme(miss_probability=0.05)
    assert all(
        map(int.__lt__, default_scheme.matches_needed, aggressive_scheme.matches_needed)
    )
    with pytest.raises(ValueError, match="No banding"):
        MinHashScheme(threshold=0.01)
