"""Test helpers for building small synthetic ledgers and collecting results."""

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay.schema import CLEAN_SCHEMA, DELIVERY_SCHEMA, RAW_SCHEMA
from outlay.sources.filesystem import claim_folder

# Disable partition coalescing and broadcast joins so that small data is planned like large data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.outlay.broadcastLimitBytes": "-1",
}

DEFAULT_RAW_LINE = {
    "filename": "north_2024-01.csv",
    "date_of_payment": "15/01/2024",
    "supplier": "Acme Ltd",
    "transaction_number": "001",
    "amount": "100.00",
}

# Files that Spark's built-in sources would skip or fail on, with the amounts 1 to 5.
EDGE_CASE_FILES = {
    "a.csv": b"Amount\n1\n",
    "_b.csv": b"Amount\n2\n",
    ".c.csv": b"Amount\n3\n",
    "d [10:30].csv": b"Amount\n4\n",
    "wide.csv": b"Amount"
    + b"".join(b",c%d" % n for n in range(1001))
    + b"\n5"
    + b"," * 1001,
    "_empty.csv": b"",
    "empty 10:30.csv": b"",
}


def table(spark: SparkSession, schema: StructType | str, records) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_ledger(spark: SparkSession, lines) -> DataFrame:
    """Build a raw ledger from per-line overrides of ``DEFAULT_RAW_LINE``."""
    return table(spark, RAW_SCHEMA, [DEFAULT_RAW_LINE | line for line in lines])


def make_long_lines(transaction_numbers: range) -> list[dict]:
    """Build distinct raw lines, each with a random 1,000-byte description that compresses poorly."""
    return [
        {
            "transaction_number": str(n),
            "description": random.Random(n).randbytes(500).hex(),
        }
        for n in transaction_numbers
    ]


def make_delivery_lines(
    spark: SparkSession, deliveries: dict[int, list[dict]]
) -> DataFrame:
    """Build the raw lines of each delivery from overrides, as in :func:`make_raw_ledger`."""
    schema = StructType([DELIVERY_SCHEMA["delivery_id"], *RAW_SCHEMA[1:]])
    lines = [
        DEFAULT_RAW_LINE | line | {"delivery_id": n}
        for n in deliveries
        for line in deliveries[n]
    ]
    return table(spark, schema, lines)


def make_clean_ledger(spark: SparkSession, column_names: str, lines) -> DataFrame:
    """Build clean lines from tuples of the named columns. Default transaction numbers are unique."""

    def make_line(number: int, values: tuple) -> dict:
        overrides = dict(zip(column_names.split(), values, strict=True))
        payment_date = overrides.get("payment_date", "2024-01-15")
        amount = overrides.get("amount", 100)
        payment_date = payment_date and date.fromisoformat(str(payment_date))
        return {
            "supplier": "ACME LTD",
            "supplier_type": "Vendor",
            "transaction_number": f"{number:06}",
            **overrides,
            "payment_date": payment_date,
            "payment_month": payment_date and payment_date.replace(day=1),
            "amount": None if amount is None else Decimal(str(amount)),
        }

    return table(spark, CLEAN_SCHEMA, [make_line(*entry) for entry in enumerate(lines)])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, in order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset, ignoring order and counting duplicates."""
    return Counter(rows(df, *columns))


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write ``files`` to ``folder``, creating it if needed."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def stopped_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the job's ``number``-th commit, or just ``after`` it."""
    commits = []

    def fake_claim_folder(*args) -> bool:
        commits.append(args)
        if len(commits) < number or after:
            claim_folder(*args)
        if len(commits) == number:
            raise InterruptedError("stopped by the test")
        return True

    with patch("outlay.sources.store.claim_folder", fake_claim_folder):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
