import json
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from outlay.llm import byte_bpe, merging
from outlay.llm.merging import tokenizer_file
from outlay.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from outlay.llm.token_counts import TokenCounter, count_tokens
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    get_physical_plan,
    generate_text,
    words,
)

FRAGMENTS = [
    *"   \n\t\r\x1c\x85  　'.,!?:é©ßİΣ́語🎉9٣_sTa",
    *("'ll", "'re", " the", "ing", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(400)),
        *(generate_text(200, 1, language) for language in ("north", "south", "east")),
        " ".join(f"a{chr(code_point)}b" for code_point in range(0x530)),
        generate_text(100_000, 2),
        "".join(words(3000, 3)),
        *("".join(words(200, 4))[:size] for size in (511, 512, 513)),
    ]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_tokenizers_library(spark, texts, name):
    reference = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    docs_df = documents(spark, texts).withColumn("n_tokens", lit("mine"))
    assert (
        collect_column_by_id(count_tokens(docs_df, tokenizer_file(name)), "n_tokens")
        == expected
    )


def test_raises_on_unsupported_tokenizer(spark, tmp_path):
    path = tmp_path / "unigram.json"
    path.write_text(json.dumps({"model": {"type": "Unigram"}}))
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), path)

    config = json.loads(tokenizer_file(WORD_TOKENIZER).read_text(encoding="utf-8"))
    del config["pre_tokenizer"]["pretokenizers"][0]
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="reach across white space"):
        count_tokens(documents(spark, []), path)


def test_token_ids_match_tiktoken_and_round_trip(spark, texts, ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs_df = documents(spark, texts).withColumns(
        {"token_ids": lit(1), "decoded": lit(2)}
    )
    result = sorted(byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks).collect())
    assert [row.token_ids for row in result] == [
        reference.encode_ordinary(t or "") for t in texts
    ]
    assert [row.decoded for row in result] == [(text or "").encode() for text in texts]


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark, ranks):
    id_arrays = [None, [], [ranks[b"a"], 10**6], [None], [ranks[b"\xc3"]]]
    encoded_df = table(
        spark, "doc_id long, token_ids array<int>", list(enumerate(id_arrays))
    )
    assert collect_column_by_id(byte_bpe.decode(encoded_df, ranks), "decoded") == [
        b"",
        b"",
        None,
        None,
        b"\xc3",
    ]


def test_encode_keeps_duplicate_and_null_id_rows_and_runs_udf_once_when_filtered(
    spark, ranks
):
    docs_df = documents(spark, ["a", "a", "a", None], ids=[1, 1, None, None])
    encoded_df = byte_bpe.encode(docs_df, ranks).filter(F.size("token_ids") > 0)
    assert get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    assert Counter(row.doc_id for row in encoded_df.collect()) == {1: 2, None: 1}


def test_full_cache_does_not_change_results(monkeypatch, ranks):
    batch = pa.array([generate_text(300, seed) for seed in range(5)])
    counter = TokenCounter(tokenizer_file(WORD_TOKENIZER).read_text(encoding="utf-8"))
    encoder = byte_bpe.Encoder(ranks)
    monkeypatch.setattr(merging, "_CACHE_ENTRIES", 50)
    encoder.encode(batch[:2])
    monkeypatch.setattr(byte_bpe, "_CACHED_ID_BYTES", 50)
    first_result = counter.count(batch).tolist(), encoder.encode(batch)
    assert (counter.count(batch).tolist(), encoder.encode(batch)) == first_result
