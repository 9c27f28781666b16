"""Tests for the built-in reports and corpus pipeline on realistic, synthetic and empty tables."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from outlay.llm import byte_bpe, queries
from outlay.llm.merging import tokenizer_file
from outlay.sources.tables import read_table
from tests.builders import table
from tests.llm.corpus import SYLLABLES, replace_words, generate_text, write_tables

REPORT_COLUMNS = {
    queries.near_duplicates: "n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.benchmark_leaks: "contaminated:boolean,n_items:bigint,similarity:double",
    queries.document_languages: "held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    queries.repeated_passages: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.secret_spans: (
        "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.token_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.quality_scores: "held_out:boolean,score:double,predicted:int",
    corpus_pipeline.run: "token_ids:array<int>,n_tokens:bigint,round_trip_ok:boolean",
}


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("report", REPORT_COLUMNS, ids=lambda report: report.__name__)
def test_empty_tables_produce_empty_report_with_expected_schema(
    spark, tmp_path, report
):
    result_df = report(spark, write_tables(tmp_path, []))
    assert (
        result_df.schema.simpleString()
        == f"struct<doc_id:bigint,{REPORT_COLUMNS[report]}>"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("report", "truth", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, sample_dir, report, truth, is_right):
    evaluation_df = report(spark, sample_dir).join(
        read_table(spark, sample_dir, truth), "doc_id"
    )
    rows = evaluation_df.selectExpr(
        "doc_id", "held_out", f"{is_right} AS is_right"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    correct_flags = [row.is_right for row in rows if row.held_out]
    assert sum(correct_flags) / len(correct_flags) >= 0.98


def test_counts_and_digests_match_manually_computed_values(spark, tmp_path):
    # The password is a fake test value.
    text = "é password: 0123456789abcdef " + "." * 201
    data_dir = write_tables(tmp_path, [text, None])

    def collect_report(report):
        return [row[1:] for row in sorted(report(spark, data_dir).collect())]

    assert collect_report(queries.repeated_passages) == [
        (231, 201, 1, digest(text[:29])),
        (0, 0, 0, digest("")),
    ]
    assert [row[:4] for row in collect_report(queries.secret_spans)] == [
        (1, 0, 1, digest("assign:2:28,hex:12:28")),
        (0, 0, 0, digest("")),
    ]
    assert collect_report(queries.token_counts)[1] == (0, 0, False)
    assert [row[2] for row in collect_report(queries.token_round_trip)] == [
        digest(text),
        digest(""),
    ]
    assert [row[1:] for row in collect_report(queries.quality_scores)] == [
        (0.5, 1),
        (0.5, 1),
    ]


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 10
    clean_texts = [
        generate_text(150, n, language) for n, language in enumerate(languages)
    ]
    item = generate_text(30, 100)
    prefix = generate_text(90, 101)
    # The token is a fake test value.
    dirty_texts = [
        f"{prefix} token=Zx81madeUp0Qq7",
        None,
        "1 2 3",
        "ひらがな",
        clean_texts[0],
    ]
    dirty_texts += [
        replace_words(clean_texts[1], 2, 1),
        f"{generate_text(90, 102)} {item}",
    ]
    data_dir = write_tables(
        tmp_path,
        clean_texts + dirty_texts,
        languages + [None] * len(dirty_texts),
        [item],
    )

    ranks = byte_bpe.read_ranks(tokenizer_file(queries.BYTE_RANKS))
    result = sorted(
        byte_bpe.decode(corpus_pipeline.run(spark, data_dir), ranks).collect()
    )
    assert [row.decoded.decode() for row in result] == [
        *clean_texts,
        f"{prefix} [SECRET]",
    ]
    assert all(
        row.round_trip_ok and row.n_tokens == len(row.token_ids) for row in result
    )


def test_language_filter_keeps_large_documents_only_in_known_languages(spark):
    rows = [
        (n, generate_text(200, n, language), language)
        for n, language in enumerate(list(SYLLABLES) * 10)
    ]
    rows += [
        (100 + n, generate_text(150_000, 100, language), None)
        for n, language in enumerate(SYLLABLES)
    ]
    unknown_lang_text = generate_text(150_000, 101).translate(
        {97 + n: 0x3042 + n for n in range(26)}
    )
    docs_df = table(
        spark,
        "doc_id long, text string, lang string",
        [*rows, (200, unknown_lang_text, None)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "").select(
        "doc_id"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in rows
    ]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_known_languages, corpus_pipeline.redact_secrets]
)
def test_stage_preserves_input_columns_despite_name_conflicts(spark, stage):
    schema = "doc_id long, text string, lang string, n_chars long"
    docs_df = table(
        spark,
        schema,
        [
            (None, generate_text(90, 1, language), language, None)
            for language in SYLLABLES
        ]
        * 2,
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["row", "score", "rejected", "secrets"], lit("mine"))
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert sorted(result_df.collect(), key=repr) == sorted(docs_df.collect(), key=repr)
