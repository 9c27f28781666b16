"""Five-stage pipeline that converts raw documents to token IDs.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. All stages but the last preserve the input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from outlay.llm import byte_bpe
from outlay.llm.decontamination import drop_contaminated
from outlay.llm.language import identify_language, learn_dictionaries
from outlay.llm.merging import tokenizer_file
from outlay.llm.near_duplicates import drop_near_duplicates
from outlay.llm.queries import BYTE_RANKS
from outlay.llm.secrets import find_secrets, labelled_tokens, redact, train_token_model
from outlay.llm.staging import materialize
from outlay.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match a corpus language.

    Languages are learned from the ``lang`` labels; unlabelled documents are classified like any
    other. If no document is labelled, no languages are learned and all documents are dropped.
    """
    classified = identify_language(_pack_rows(docs), learn_dictionaries(docs))
    return classified.filter(~col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ``doc_id`` per group.

    Documents with no words or no ID are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null and empty texts are kept.

    Items shorter than 7 words must match in full.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars`` for redacted rows.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    scanned = find_secrets(_pack_rows(docs), train_token_model(labelled_tokens(docs)))
    redacted = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    return (
        scanned.withColumn("text", redact(col("text"), col("secrets")))
        .select(when(size("secrets") > 0, redacted).otherwise(col("row")).alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens, round_trip_ok)`` per row; null text has no tokens."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS))
    text = coalesce("text", lit("")).cast("binary")
    return byte_bpe.encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text).alias("round_trip_ok"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid name collisions with columns an operator adds."""
    return docs.select(struct("*").alias("row"), "text")
