"""Byte-level BPE encoding and decoding in SQL, run by an in-process DuckDB inside each task."""

import base64
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from outlay.llm.batches import cache_per_worker, slice_bounds, with_computed_columns
from outlay.llm.expressions import text_or_empty
from outlay.llm.merging import apply_merges, distinct_chunks

# Pre-tokenization expected by the rank files: contractions, letters, digits, symbols and spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token, its byte offset in the word, and the next token. Each iteration finds
# every word's leftmost lowest-rank pair, drops the left row and replaces the right row with the
# merged token. A word with no mergeable pair is marked finished and exits the recursion.
MERGED_WORDS_SQL = """
WITH RECURSIVE tokens(word, position, token, next_position, next_token, finished) AS (
    SELECT word, position, token, position + 1, next_token, false FROM word_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((merged::BIGINT << 32) + (position << 16) + next_position) AS packed
            FROM tokens JOIN merges ON token = left_token AND next_token = right_token
            WHERE NOT finished
            GROUP BY word
        ), chosen AS (
            SELECT word, (packed >> 32)::INT AS merged,
                   ((packed >> 16) & 65535)::INT AS left_at, (packed & 65535)::INT AS right_at
            FROM lowest
        )
        SELECT word,
               if(position = right_at, left_at, position),
               if(position = right_at, merged, token),
               next_position,
               if(next_position = left_at, merged, next_token),
               merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM left_at
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, position
"""

DECODED_TEXTS_SQL = """
SELECT text, unhex(string_agg(hex_bytes, '' ORDER BY position)) AS decoded, count(*) AS n_known
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
"""

# The recursive CTE scans all of a word's rows for every merge, so it is quadratic in word length.
_MAX_SQL_WORD_LENGTH = 512
_CACHED_ID_BYTES = 20 << 20
_TOKENS_PER_QUERY = 1 << 17
_WORDS_PER_QUERY = 15_000
_DATABASE_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    "autoinstall_known_extensions": False,
    # Release memory after each query, since it counts toward the executor's memory limit.
    "allocator_flush_threshold": "4MB",
    "allocator_bulk_deallocation_flush_threshold": "4MB",
}


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load token ids from a ``.tiktoken`` file with one base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add a ``token_ids`` column that matches the output of tiktoken's ``encode_ordinary``.

    Null and empty texts produce an empty array. Texts are never truncated. Words over 512 bytes
    use an equivalent heap-based merge instead of SQL. No shuffle is required.
    """
    get_encoder = cache_per_worker(documents.sparkSession, Encoder, ranks)
    return with_computed_columns(
        documents,
        text_or_empty(),
        lambda texts: [get_encoder().encode(texts)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    Null and empty arrays decode to empty bytes. Arrays with a null or unknown id decode to null.
    """
    get_decoder = cache_per_worker(encoded_df.sparkSession, Decoder, ranks)
    token_ids = coalesce(col("token_ids"), array()).cast("array<int>")
    return with_computed_columns(
        encoded_df, token_ids, lambda ids: [get_decoder().decode(ids)], "decoded binary"
    )


def encode_and_decode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task, not two."""
    get_codec = cache_per_worker(
        documents.sparkSession, lambda r: (Encoder(r), Decoder(r)), ranks
    )

    def round_trip(texts: pa.Array) -> tuple:
        encoder, decoder = get_codec()
        token_ids = encoder.encode(texts)
        return token_ids, decoder.decode(token_ids)

    schema = "token_ids array<int>, decoded binary"
    return with_computed_columns(documents, text_or_empty(), round_trip, schema)


class Encoder:
    """Per-worker BPE encoder that caches encoded chunks to avoid repeating merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._spellings = {rank: token for token, rank in ranks.items()}
        merge_rules = np.fromiter(_merge_rows(ranks), (np.int32, 3))
        columns = zip(("left_token", "right_token", "merged"), merge_rules.T)
        self._database = _connect_with_table("merges", pa.table(dict(columns)))
        self._split = regex.compile(SPLIT_PATTERN).findall
        # Storing the cache as two Arrow arrays uses a fifth of the memory of a dict.
        self._chunks = pa.array([], pa.large_string())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        chunks, order, starts = distinct_chunks(texts)
        # Probe the batch with the cached chunks, so the hash table is built on the smaller side.
        cache_hits = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[cache_hits.drop_null()] = pc.indices_nonzero(
            cache_hits.is_valid()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._chunks) + np.arange(is_miss.sum())
        uncached = chunks.filter(is_miss)
        chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_chunks(np.array(uncached))]
        )
        if chunk_ids.nbytes <= _CACHED_ID_BYTES:
            self._chunks, self._chunk_ids = (
                pa.concat_arrays([self._chunks, uncached]),
                chunk_ids,
            )
        ordered_ids = chunk_ids.take(cache_indices[order])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(starts), ordered_ids.values
        )

    def _encode_chunks(self, chunks: Iterable[str]) -> pa.ListArray:
        chunk_words = list(map(self._split, chunks))
        # Each word's token ids are packed as 32-bit integers.
        ids_by_word, unmerged = {}, {}
        for word in set(chain.from_iterable(chunk_words)):
            word_bytes = word.encode()
            if word_bytes in self._ranks:
                ids_by_word[word] = np.int32(self._ranks[word_bytes]).tobytes()
            elif len(word_bytes) > _MAX_SQL_WORD_LENGTH:
                ids_by_word[word] = self._merge_long_word(word_bytes)
            else:
                unmerged[word] = word_bytes
        for words in batched(unmerged, _WORDS_PER_QUERY):
            ids_by_word.update(
                zip(words, self._merge_words([unmerged[word] for word in words]))
            )
        packed = [
            b"".join(map(ids_by_word.__getitem__, words)) for words in chunk_words
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _merge_words(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int32)
        ends = np.cumsum(lengths, dtype=np.int32)
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[ends - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "position": np.arange(len(tokens), dtype=np.int32)
            - np.repeat(ends - lengths, lengths),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._database.register("word_bytes", pa.table(columns))
        merged = self._database.execute(MERGED_WORDS_SQL).fetchnumpy()
        packed = merged["token"].astype(np.int32).tobytes()
        byte_offsets = 4 * np.searchsorted(merged["word"], np.arange(len(words) + 1))
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _merge_long_word(self, word: bytes) -> bytes:
        symbols = [word[i : i + 1] for i in range(len(word))]
        apply_merges(symbols, self._rank_of_pair, self._spellings)
        return np.array(
            [self._ranks[symbol] for symbol in symbols if symbol], np.int32
        ).tobytes()

    def _rank_of_pair(self, pair: tuple[bytes | None, bytes | None]) -> int | None:
        left, right = pair
        return self._ranks.get(left + right) if left and right else None


class Decoder:
    """Per-worker BPE decoder that converts token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        token_ids = pa.array(ranks.values(), pa.int32())
        hex_bytes = [token.hex() for token in ranks]
        vocabulary = pa.table({"token": token_ids, "hex_bytes": hex_bytes})
        self._database = _connect_with_table("vocabulary", vocabulary)

    def decode(self, token_ids: pa.ListArray) -> list[bytes | None]:
        """Decode each array of ids to bytes, or to None if any id is out of vocabulary."""
        slices = slice_bounds(token_ids, _TOKENS_PER_QUERY)
        return [
            text
            for start, end in slices
            for text in self._decode_slice(token_ids[start:end])
        ]

    def _decode_slice(self, token_ids: pa.ListArray) -> list[bytes | None]:
        lengths = token_ids.value_lengths().to_numpy()
        columns = {
            "text": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
            "position": np.arange(lengths.sum(), dtype=np.int32),
            "token": token_ids.flatten(),
        }
        self._database.register("text_tokens", pa.table(columns))
        texts = [None if length else b"" for length in lengths]
        for text_index, decoded, n_known in self._database.execute(
            DECODED_TEXTS_SQL
        ).fetchall():
            if n_known == lengths[text_index]:
                texts[text_index] = decoded
        return texts


def _merge_rows(ranks: dict[bytes, int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(left, right, merged)`` ids for each token pair whose concatenation is a token."""
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                yield ranks[token[:split]], ranks[token[split:]], rank


def _connect_with_table(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config=_DATABASE_SETTINGS)
    connection.from_arrow(table).create(name)
    return connection
