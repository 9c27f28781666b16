"""BPE token counting without building token sequences: symbols per word minus merges applied."""

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from outlay.llm.batches import cache_per_worker, with_computed_columns
from outlay.llm.expressions import text_or_empty
from outlay.llm.merging import apply_merges, distinct_chunks, trim_cache

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_VALIDATION_TEXT = (
    "It's done.\n\n  Is it, so? See www.example.com:80;\r\nCafé camelCase!\t12345 end."
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens`` to each document, without a shuffle.

    ``tokenizer_path`` must be a ``tokenizers`` file for a byte-level BPE tokenizer that splits on
    whitespace; other tokenizers raise ``ValueError``. Counts match the library's output without
    BOS or EOS tokens, and a special token appearing in the text counts as one token. Null and
    empty texts have zero tokens. Long texts and words are counted without truncation.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_supported(tokenizer_json)
    get_counter = cache_per_worker(documents.sparkSession, TokenCounter, tokenizer_json)
    return with_computed_columns(
        documents,
        text_or_empty(),
        lambda texts: [get_counter().count(texts)],
        "n_tokens long",
    )


class TokenCounter:
    """Per-worker counter that applies BPE merges; ``tokenizers`` only normalizes and splits."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end = model.get("end_of_word_suffix") or ""
        self._symbols = vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._products = [vocab[a + b] for a, b in merges]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # A space plus Latin letters is one word, encoded per character, so a lookup table suffices.
        self._latin_spellings = {
            code_point: self._library_words(chr(code_point) + "a")[0][:-1]
            for code_point in range(256)
            if _LATIN_WORD.fullmatch(chr(code_point) + "a")
        }
        self._chunk_counts: dict[str, int] = {}
        self._word_counts: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, chunk_indices, text_offsets = distinct_chunks(texts)
        get_cached_count = self._chunk_counts.get
        chunk_counts = (
            get_cached_count(chunk) or self._count_chunk(chunk)
            for chunk in np.array(chunks)
        )
        counts = np.fromiter(chunk_counts, np.int64)
        trim_cache(self._chunk_counts)
        trim_cache(self._word_counts)
        return np.diff(
            np.concatenate([[0], np.cumsum(counts[chunk_indices])])[text_offsets]
        )

    def _count_chunk(self, chunk: str) -> int:
        if _LATIN_WORD.fullmatch(chunk):
            count = self._count_word(chunk.translate(self._latin_spellings))
        else:
            segments = self._specials.split(chunk)
            words = chain.from_iterable(map(self._library_words, segments))
            count = len(segments) - 1 + sum(map(self._count_word, words))
        self._chunk_counts[chunk] = count
        return count

    def _library_words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _count_word(self, word: str) -> int:
        if (count := self._word_counts.get(word)) is None:
            symbols = list(map(self._symbols.__getitem__, word))
            symbols[-1] = self._symbols[word[-1] + self._word_end]
            count = len(word) - apply_merges(symbols, self._ranks.get, self._products)
            self._word_counts[word] = count
        return count


def _require_supported(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        "merges" not in model
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be counted")

    special_tokens = [token["content"] for token in config["added_tokens"]]
    sample_text = _VALIDATION_TEXT + "".join(
        f" {token} a{token}b" for token in special_tokens
    )
    expected = Tokenizer.from_str(tokenizer_json).encode(
        sample_text, add_special_tokens=False
    )
    if TokenCounter(tokenizer_json).count(pa.array([sample_text]))[0] != len(expected):
        raise ValueError(
            "This tokenizer's words reach across white space or punctuation"
        )
