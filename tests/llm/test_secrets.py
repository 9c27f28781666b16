import random
import re
import string

import pytest
from pyspark.sql.functions import col, lit

from outlay.llm.secrets import find_secrets, labelled_tokens, redact, train_token_model
from tests.builders import collect_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    get_physical_plan,
    generate_text,
    words,
)

# All keys and passwords in this file are fake test values.
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "AKIA",
        "akia",
        "ſecret",
    ),
    *(" ", " ", "=", ":", "'", '"', "\n", "é", "🎉", " = ", '": "'),
    *("0123456789ab", "deadbeef", "MADEUP12", "ZZZZZZ", "x.y/z+", "f"),
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark, [*(generate_text(600, seed) for seed in range(40)), *EDGE_CASE_TEXTS]
    )
    return train_token_model(labelled_tokens(corpus_df))


def test_pattern_spans_match_python_regex_scan(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [40] * 300 + [60_000]]
    texts += EDGE_CASE_TEXTS
    scanned_df = find_secrets(documents(spark, texts), model)
    detected_spans = [
        [tuple(span) for span in spans if span.kind != "random"]
        for spans in collect_column_by_id(scanned_df, "secrets")
    ]
    assert detected_spans == list(map(pattern_spans, texts))
    assert {span[0] for spans in detected_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert "Python" not in get_physical_plan(scanned_df)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        for _ in range(200)
    ]
    identifiers = [
        separator.join(words(5, seed))
        for separator in ("", "_", "-")
        for seed in range(900, 960)
    ]
    identifiers += [
        "".join(map(str.title, words(5, seed))) for seed in range(960, 1000)
    ]
    identifiers += ["-" * 70, "X" * 40]
    scanned_df = find_secrets(
        documents(spark, [f"é {token} é" for token in keys + identifiers]), model
    )
    detected_spans = collect_column_by_id(scanned_df, "secrets")
    assert (
        sum(
            list(map(tuple, spans)) == [("random", 2, 30)]
            for spans in detected_spans[:200]
        )
        >= 190
    )
    assert not any(detected_spans[200:])


def test_model_has_zero_weights_without_valid_examples(spark):
    examples_df = table(
        spark, "token string, is_secret boolean", [(None, True), ("abc", None)]
    )
    assert not any(train_token_model(examples_df))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    filler = "🎉" * 2500
    key = "0123456789abcdef0123"
    cases = {
        f'a token = "{key}" b': 'a [SECRET]" b',
        key: "[SECRET]",
        f"{filler} {key}\r\n{filler} {key}.": f"{filler} [SECRET]\r\n{filler} [SECRET].",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs_df = documents(spark, [*cases, *cases], ids=[None] * 12).withColumn(
        "secrets", lit("mine")
    )
    redacted_df = find_secrets(docs_df, model).select(
        "text", redact(col("text"), col("secrets"))
    )
    assert collect_multiset(redacted_df) == dict.fromkeys(cases.items(), 2)
