"""Predefined corpus reports. Each takes a session and a directory of ``<table>.parquet`` tables.

They read ``documents(doc_id, text, lang)``, ``labels(doc_id, quality)`` and
``benchmark(item_id, text)``, and return one row per document. Long outputs are reported as SHA-256
digests so that runs can be compared; the underlying operators return the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from outlay.llm import byte_bpe
from outlay.llm.decontamination import benchmark_matches
from outlay.llm.expressions import text_bytes
from outlay.llm.language import identify_language, learn_dictionaries
from outlay.llm.merging import tokenizer_file
from outlay.llm.near_duplicates import near_duplicate_groups
from outlay.llm.quality import score_quality, train_quality_model
from outlay.llm.repeated_passages import remove_repeated_passages
from outlay.llm.sampling import held_out
from outlay.llm.secrets import (
    PATTERN_KINDS,
    find_secrets,
    labelled_tokens,
    train_token_model,
)
from outlay.llm.token_counts import count_tokens
from outlay.plans.joins import join_on
from outlay.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_LENGTH = 2048


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and highest similarity."""
    documents = read_table(spark, data_dir, "documents")
    match_stats = (
        benchmark_matches(documents, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return join_on(documents.select("doc_id"), match_stats, ["doc_id"], "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("similarity").alias("similarity"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries built from the training split."""
    documents = read_table(spark, data_dir, "documents")
    dictionaries = learn_dictionaries(documents.filter(~held_out()))
    return identify_language(documents, dictionaries).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated passages of at least 200 bytes."""
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256(col("kept_bytes")).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern-matched ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    documents = read_table(spark, data_dir, "documents")
    return find_secrets(
        documents, train_token_model(labelled_tokens(documents))
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        _sha256(format_spans(filter_by_kind(*PATTERN_KINDS))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(
        documents, tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(",", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a model fitted on the training split of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
