"""Shared helpers for the byte-pair encoding (BPE) tokenizers: text chunking and symbol merging."""

import os
import string
from collections.abc import Callable, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

# A full cache keeps its oldest entries, since frequent words tend to appear first.
_CACHE_ENTRIES = 800_000

# Unicode's White_Space characters.
_ASCII_SPACES = b"\t\n\v\f\r "
_OTHER_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table: ``256 * a + b`` is true if a word always ends between bytes a and b."""
    space_last_bytes = [
        *_ASCII_SPACES,
        *(chr(space).encode()[-1] for space in _OTHER_SPACES),
    ]
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(_ASCII_SPACES)] = True
    is_boundary[space_last_bytes] = False
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return is_boundary.ravel()


_IS_WORD_BOUNDARY = _build_boundary_table()


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``directory`` (default ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at whitespace and punctuation boundaries that no token can span.

    Returns the distinct chunks, the dictionary index of every chunk in order, and the offset of
    each text's first chunk. Words repeat, so deduplicating leaves far less to tokenize.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_WORD_BOUNDARY[data[:-1] * np.uint16(256) + data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(bounds, offsets),
    )


def trim_cache(cache: dict) -> None:
    """Evict the newest entries until the cache is within its size limit."""
    for key in list(islice(reversed(cache), max(0, len(cache) - _CACHE_ENTRIES))):
        del cache[key]


def apply_merges(
    symbols: list,
    get_rank: Callable[[tuple], int | None],
    merged_by_rank: Sequence | Mapping,
) -> int:
    """Apply all BPE merges, lowest rank first and then leftmost, and return the merge count.

    Mergeable pairs are kept in a heap and symbols in a linked list, so a word of n symbols takes
    O(n log n). The pair with rank r becomes ``merged_by_rank[r]``. ``symbols`` is modified in place,
    with None in the empty slots; ``get_rank`` must return None for any pair containing None.
    """
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    symbols.append(
        None
    )  # Sentinel after the last symbol and, at index -1, before the first.
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = merged_by_rank[rank]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges
