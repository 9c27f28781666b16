"""Document quality scoring with boosted trees trained on text statistics."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from outlay.llm.batches import with_computed_columns
from outlay.llm.boosting import Forest, fit_forest
from outlay.llm.expressions import text_bytes

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": string.whitespace.encode(),
    "non_ascii": bytes(range(128, 256)),
}
_IN_CLASS = np.array(
    [np.isin(np.arange(256), list(chars)) for chars in _BYTE_CLASSES.values()], np.int64
)

STATISTICS = (
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "bytes",
    "words",
    "bytes_per_word",
    "words_per_line",
    "share_of_short_words",
    "share_of_distinct_words",
    "share_of_commonest_word",
    "share_of_distinct_lines",
    "share_of_finished_lines",
    "compression_ratio",
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    **boosting_params,
) -> Forest:
    """Fit a forest on at most ``max_examples`` rows of ``labels(doc_id, quality)``, sampled by hash.

    Features are computed on the executors, so no text is collected to the driver.
    ``boosting_params`` is passed to :func:`fit_forest`. Labels that are null, not 0 or 1, or have no
    matching document are ignored; conflicting labels resolve to 0. With no labels, all scores are 0.5.
    """
    order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(*order)
        .limit(max_examples)
    )
    featurized = with_computed_columns(
        documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        text_bytes(),
        lambda texts: [list(document_statistics(texts))],
        "statistics array<double>",
    )
    examples = (
        featurized.drop("text")
        .distinct()
        .orderBy(*order, "statistics")
        .limit(max_examples)
    )
    table = examples.toArrow()
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, table["quality"].to_numpy(), **boosting_params)


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add ``score``, the probability of label 1, to each document, without a shuffle.

    The score depends only on the document's full text. Null text is scored as an empty string.
    """
    return with_computed_columns(
        documents,
        text_bytes(),
        lambda texts: [model.probability(document_statistics(texts))],
        "score double",
    )


def document_statistics(texts: pa.BinaryArray) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text. Shares with a zero denominator are 0."""
    compressor = zstandard.ZstdCompressor(level=1)
    return np.array([_statistics(text, compressor) for text in texts.to_pylist()])


def _statistics(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    word_counts = Counter(text.split())
    lines = text.splitlines()
    n_bytes = len(text) or 1
    n_words = word_counts.total() or 1
    n_lines = len(lines) or 1
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_IN_CLASS @ byte_counts / n_bytes).tolist(),
        len(text),
        word_counts.total(),
        len(text) / n_words,
        word_counts.total() / n_lines,
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        len(compressor.compress(text)) / n_bytes,
    ]
