"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language gets a zstandard
raw-content dictionary of its most frequent words, and the smallest output gives the prediction.
"""

import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
)

from outlay.llm.batches import cache_per_worker, with_computed_columns
from outlay.llm.expressions import text_or_empty
from outlay.llm.sampling import sample_documents
from outlay.plans.ranking import top

UNDETERMINED = "und"

# The length cap splits scripts that don't use spaces, and also bounds the dictionary size.
_WORD = r"[\p{L}\p{M}]{1,24}"
_NOISE_BYTES = (string.punctuation + string.digits).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Without compressible padding, a short text is stored uncompressed regardless of the dictionary.
_PADDING = bytes(64)
# Lower levels search so little of a large dictionary that results skew toward the smallest one.
_COMPRESSION_LEVEL = 5
# A dictionary only helps near the start of a frame; later matches come from the text itself.
_CHUNK_BYTES = 4096


def learn_dictionaries(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    words_per_language: int = 10_000,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, most frequent language first.

    ``labelled_docs`` has columns ``(doc_id, text, lang)``. Each dictionary is built from at most
    ``documents_per_language`` full texts and holds the top ``words_per_language`` words by document
    frequency. Rows with a null language or no words add nothing to the dictionaries. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    with_lang = labelled_docs.filter(col("lang").isNotNull())
    words = array_distinct(regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0))
    doc_frequencies = (
        sample_documents(with_lang, documents_per_language, per=["lang"])
        .select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Put the most frequent words last, where back-references to them take the fewest bits.
    rarest_first = sort_array(collect_list(struct("position", "word")), asc=False)
    dictionary_rows = (
        top(
            doc_frequencies,
            [desc("count"), col("word")],
            words_per_language,
            per=["lang"],
        )
        .groupBy("lang")
        .agg(array_join(rarest_first["word"], " ").alias("content"))
        .join(with_lang.groupBy("lang").count(), "lang")
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(dictionary_rows) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    return {
        language: f" {content} ".encode() for language, content, _ in dictionary_rows
    }


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each document, without a shuffle.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the runner-up, or
    over compression without a dictionary if there is only one language. Below ``min_margin`` the
    document is ``rejected`` and ``lang_pred`` is only a best guess. Ties go to the first dictionary.

    If the text is null or has no letters, or there are no dictionaries, the document is labelled
    ``und`` with score 0 and rejected. Compressed sizes are summed over consecutive chunks of at most
    4 KB, so all parts of a text are weighted equally and the margin does not shrink with length.
    """
    get_classifier = cache_per_worker(
        documents.sparkSession, _Classifier, dict(dictionaries)
    )

    def classify_batch(texts: pa.Array) -> tuple:
        languages, margins = zip(*map(get_classifier().classify, texts.to_pylist()))
        rejected = [
            lang is None or margin < min_margin
            for lang, margin in zip(languages, margins)
        ]
        return (
            [UNDETERMINED if lang is None else lang for lang in languages],
            margins,
            rejected,
        )

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(documents, text_or_empty(), classify_batch, schema)


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = list(dictionaries)
        self._plain, *self._compressors = _compressors([b"", *dictionaries.values()])

    def classify(self, text: str) -> tuple[str | None, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return None, 0.0
        normalized = f" {text.lower()} ".encode().translate(
            _WHITESPACE_TO_SPACE, _NOISE_BYTES
        )
        sizes = [
            _compressed_size(compressor, normalized) for compressor in self._compressors
        ]
        best_index = sizes.index(min(sizes))
        best_size = sizes.pop(best_index)
        runner_up_size = (
            min(sizes) if sizes else _compressed_size(self._plain, normalized)
        )
        return self._languages[best_index], max(0.0, 1 - best_size / runner_up_size)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    """Return the total size of ``data`` with each chunk compressed as a separate frame."""
    return sum(
        len(compressor.compress(data[start : start + _CHUNK_BYTES] + _PADDING))
        for start in range(0, len(data), _CHUNK_BYTES)
    )


def _compressors(contents: list[bytes]) -> Iterator[zstandard.ZstdCompressor]:
    """Yield one compressor per dictionary, all with the same parameters.

    Given only a compression level, zstandard would tune the parameters to each dictionary's size.
    """
    # min_match=4 covers a two-letter word and its surrounding spaces.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        dict_size=max(map(len, contents)),
        min_match=4,
        write_content_size=False,
    )
    for content in contents:
        zstd_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        yield zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        )
