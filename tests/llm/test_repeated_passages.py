import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from outlay.llm.repeated_passages import remove_repeated_passages
from outlay.llm.suffixes import select_suffixes, multikey_quicksort
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_text


def brute_force_remove_repeats(texts, window_size):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[pos : pos + window_size]
        for t in texts
        for pos in range(len(t) - window_size + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            if counts[text[pos : pos + window_size]] > 1:
                removed_mask[pos : pos + window_size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.item)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(text, "u1")[
            ~removed_mask
        ].tobytes()


def collect_removed_and_kept(result_df):
    rows = sorted(result_df.select("doc_id", "removed", "kept_bytes").collect())
    return [(list(map(tuple, row.removed)), bytes(row.kept_bytes)) for row in rows]


@pytest.mark.parametrize("bucket_size", [100_000, 150])
def test_removal_matches_brute_force_regardless_of_bucket_boundaries(
    spark, bucket_size
):
    line = generate_text(12, 1)
    passage = generate_text(60, 2, "east")
    base_text = generate_text(300, 3, "south")
    long_text = generate_text(25_000, 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n % 30, n)} {line} {generate_text(n % 27, n % 7)}"
            for n in range(100, 220)
        ),
        *(f"{generate_text(n % 40, n)}{passage[n % 90 :]}{n}" for n in range(300, 340)),
        *(replace_words(base_text, n % 8, n) for n in range(20)),
        *(
            f"{n}<{generate_text(50, size)[:size]}>{n}"
            for size in (197, 198, 199)
            for n in range(2)
        ),
        f"{long_text} {long_text[65_400:65_700]}",
    ]
    result_df = remove_repeated_passages(
        documents(spark, texts), bucket_size=bucket_size
    )
    assert collect_removed_and_kept(result_df) == list(
        brute_force_remove_repeats(texts, 200)
    )


def test_removes_overlapping_repeats_over_binary_alphabet(spark):
    rng = random.Random(0)
    fragments = ["".join(rng.choices("a\0", k=size)) for size in (9, 17, 26)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(2, 9))) for _ in range(60)]
    result_df = remove_repeated_passages(
        documents(spark, texts), min_bytes=70, bucket_size=12
    )
    assert collect_removed_and_kept(result_df) == list(
        brute_force_remove_repeats(texts, 70)
    )


def test_treats_each_row_as_a_document_regardless_of_ids_and_extra_columns(spark):
    repeated = generate_text(50, 1)
    unique_a = generate_text(50, 2)
    unique_b = generate_text(50, 3)
    docs_df = documents(
        spark,
        [repeated, repeated, unique_a, repeated, unique_b],
        ids=[1, 1, 1, None, None],
    )
    conflicting_columns = dict.fromkeys(
        ["removed", "kept_bytes", "version", "starts"], lit("mine")
    )
    result = remove_repeated_passages(
        docs_df.withColumns(conflicting_columns)
    ).collect()
    assert Counter((r.doc_id, r.kept_bytes.decode(), r.version) for r in result) == {
        (1, "", "mine"): 2,
        (1, unique_a, "mine"): 1,
        (None, "", "mine"): 1,
        (None, unique_b, "mine"): 1,
    }


@settings(max_examples=200)
@given(st.lists(st.text("ab\xff", max_size=24), min_size=1, max_size=60))
def test_multikey_quicksort_matches_builtin_sort(strings):
    padded = [string.encode("latin-1").rjust(24, b"a") for string in strings]
    order = multikey_quicksort(
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, 24)
    )
    assert [padded[index] for index in order] == sorted(padded)


def test_selected_suffixes_are_sparse_and_cover_each_window_once():
    text = generate_text(30_000, 1).encode()
    _, offsets, starts, ends = np.concatenate(list(select_suffixes(text, 200))).T
    assert [0, *(ends - 199)] == [*starts, len(text) - 199]
    assert ((ends - 200 <= offsets) & (offsets + 32 <= starts + 200)).all()
    assert len(offsets) < len(text) / 75
