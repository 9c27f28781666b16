"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import table

SYLLABLES = {
    "north": ["th", "er", "ing", "and", "sh", "ou", "wh", "st"],
    "south": ["ción", "que", "ña", "os", "lla", "do", "ez", "mi"],
    "east": ["жи", "ко", "ст", "ва", "ны", "ро", "ле", "ду"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 + 34 = 46",
    "It's  İstanbul's ΟΔΟΣ, isn't it?\x1c\x85 é ́ ﬁ ẞ\n\n  end 　  x ",
    "日本語のテキストには空白がない。👩‍👩‍👧 🎉🎉\x00\x00",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "ab " * 700,
    "z" * 3000,
]


def words(count: int, seed: int, language: str = "north") -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "north") -> str:
    """Generate a string of random space-separated words."""
    return " ".join(words(count, seed, language))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with words that it does not contain."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions. Default IDs count up from 0."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return table(spark, "doc_id long, text string", rows).repartition(3)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def write_tables(
    folder: Path, texts, languages=None, benchmark_texts=(), labels=()
) -> str:
    """Write the ``documents``, ``benchmark`` and ``labels`` tables and return their directory."""
    tables = {
        "documents": {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(languages or [None] * len(texts), pa.string()),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
            "text": pa.array(benchmark_texts, pa.string()),
        },
        "labels": {
            "doc_id": pa.array(range(len(labels)), pa.int64()),
            "quality": pa.array(labels, pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
