"""Generate small synthetic data directories for tests. All names and payments are fictional.

The edge-case dataset uses low-cardinality values so that every report encounters ties, duplicates
and nulls. It is also skewed: one payment, one file and one supplier each get a third of the lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from outlay.schema import CODING_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
SCHEMAS = {
    "payment_lines": dict.fromkeys(RAW_COLUMNS, TEXT),
    "ledger_files": {"filename": TEXT, "received_at": TIME, "file_bytes": pa.binary()},
    "deliveries": {"delivery_id": LONG, "filename": TEXT, "received_at": TIME},
    "delivery_lines": {"delivery_id": LONG, **dict.fromkeys(SOURCE_COLUMNS, TEXT)},
    "name_reviews": {
        "review_id": LONG,
        "name_a": TEXT,
        "name_b": TEXT,
        "same_supplier": pa.bool_(),
    },
    "expense_labels": {"accounting_label": TEXT, "readable_label": TEXT},
    "transfer_rules": {"rule_column": TEXT, "rule_value": TEXT},
    "public_bodies": {"body_name": TEXT, "body_kind": TEXT},
}

BLANKS = [None, "", " ", "\xa0"]
SUPPLIERS = [
    *BLANKS,
    *"Acme Ltd|acme ltd |ACME LIMITED|Acme Ltd.|Acme  Ltd|Acme Ltd\t|Acne Ltd|Amce Ltd".split(
        "|"
    ),
    *"Straße plc|STRASSE PLC|Café Trust|Cafe Trust|---|***|A|B|AB|Moor Council".split(
        "|"
    ),
    *(f"Firm {number * number}" for number in range(60)),
]
EXPENSE_TYPES = [
    *BLANKS,
    "Rent",
    "rent",
    " Rent\xa0",
    "Grants",
    "Fees",
    "Travel",
    "Équipement",
]
SUPPLIER_TYPES = [*BLANKS, "Vendor", "Vendor", "Vendor ", "VENDOR", "Grant", "WGA Only"]
DESCRIPTIONS = [
    *BLANKS,
    " padded ",
    'say "yes", twice',
    "back\\slash\\",
    "two\nlines",
    "#1",
    "µm",
]

# Deliberately malformed synthetic values.
BAD_DATES = [
    "",
    " ",
    "31/02/2023",
    "1/2/23",
    "2023-2-1",
    "01/02/2023 00:00",
    "45000",
    "soon",
]
BAD_AMOUNTS = ["", " ", "£", "n/a", "(5)", "NaN", "12d", "1e16", "1 000"]
AMOUNTS = [
    *["100", "100.00", "£100", "1e2", "-100", "-£100.00", "250.5", "-250.50"],
    *["0", "1.005", "24,999.99", "25,000", "99999.995"],
]
LARGE_AMOUNTS = ["1,000,000", "10,000,000.00", "£150,000,000", "-2,500,000"]


def write_data_dir(data_dir: Path, **tables: list) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(fields, r))
            for r in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_data_dir(data_dir: Path, seed: int = 0) -> str:
    """Write a data directory with edge cases in every table."""
    rng = random.Random(seed)
    months = ["2022-11", "2023-01", "2023-02", "2023-06", "2024-03"]
    filenames = [
        f"{office}_{month}.csv" for office in ("north", "North", "") for month in months
    ]
    filenames += [
        "north_2023-01 +extra.csv",
        "north_2023-13.csv",
        "nomonth.csv",
        "a_b_2023-01.csv",
    ]
    lines = [
        {**line, "filename": _skewed_choice(rng, filenames)}
        for line in _random_lines(rng, 1500)
    ]
    lines += rng.choices(lines, k=150) + [{"filename": filenames[1]}] * 3

    timestamps = [
        datetime(2023, 6, 30, 23, 59, 59),
        datetime(2023, 7, 1),
        datetime(2024, 1, 1),
    ]
    delivery_filenames = [*filenames[:6], "south_2023-01.csv"]
    deliveries = [
        (n, rng.choice(delivery_filenames), rng.choice(timestamps))
        for n in rng.sample(range(20), 16)
    ]
    redelivered_lines = rng.choices(lines, k=300) + _random_lines(rng, 200)
    name_pairs = [(rng.choice(SUPPLIERS), rng.choice(SUPPLIERS)) for _ in range(100)]
    return write_data_dir(
        data_dir,
        payment_lines=lines,
        ledger_files=_random_files(rng, timestamps),
        deliveries=deliveries,
        delivery_lines=[
            {**line, "delivery_id": rng.randrange(5, 25)} for line in redelivered_lines
        ],
        name_reviews=[
            (n, *p, rng.choice([True, False, None]))
            for n, p in enumerate(name_pairs, -10)
        ],
        expense_labels=[
            *[
                ("Rent", "Premises"),
                (" Rent", "Premises "),
                ("Fees", "Premises"),
                ("Fees", " "),
            ],
            *[("Grants", "Aid"), ("Grants", "Awards"), (None, "Other"), ("", "Other")],
        ],
        transfer_rules=[
            *[
                ("expense_type", "Grants "),
                ("expense_type", "Grants"),
                ("expense_type", " "),
            ],
            *[("supplier_type", "Grant"), ("Supplier_Type", "Vendor"), (None, "Rent")],
        ],
        public_bodies=[
            *[("moor council", "Local"), ("MOOR COUNCIL ", " Agency"), ("Firm 4", " ")],
            *[
                ("straße plc", None),
                (" ", "Agency"),
                (None, "Agency"),
                ("Never Paid", "Fund"),
            ],
        ],
    )


def csv_bytes(
    records: list[list], line_terminator: str = "\r\n", encoding: str = "latin-1"
) -> bytes:
    """Serialize records to CSV bytes."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode(encoding)


def _skewed_choice(rng: random.Random, values: list):
    return values[4] if rng.random() < 1 / 3 else rng.choice(values)


def _random_date(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, None, None, *BAD_DATES])
    base_date = date(*rng.choice([(2020, 3), (2022, 3), (2023, 3), (2023, 6)]), 25)
    day = base_date + timedelta(rng.choice([*range(16), 200, 300, 366]))
    formatted_dates = [
        f"{day:%d/%m/%Y}",
        f"{day.day}/{day.month}/{day.year}",
        f"{day}",
        f"\xa0{day} ",
    ]
    return rng.choice(formatted_dates)


def _random_lines(rng: random.Random, count: int) -> list[dict]:
    def generate_line() -> dict:
        values = {
            "date_of_payment": _random_date(rng),
            "expense_type": _skewed_choice(rng, EXPENSE_TYPES),
            "expense_area": rng.choice([None, " ", "Estates", "Estates ", "ESTATES"]),
            "supplier": rng.choice(SUPPLIERS[: rng.choice([12, len(SUPPLIERS)])]),
            "transaction_number": rng.choice(
                [None, "", "007 ", *(f"{n:03}" for n in range(40))]
            ),
            "amount": rng.choice([None, *BAD_AMOUNTS, *AMOUNTS * 6, *LARGE_AMOUNTS]),
            "description": _skewed_choice(rng, DESCRIPTIONS),
            "supplier_post_code": rng.choice(
                [None, " ", "XA1 1AA", "XA1 1AA ", "xa1 1aa"]
            ),
            "supplier_type": _skewed_choice(rng, SUPPLIER_TYPES),
            **dict.fromkeys(
                CODING_COLUMNS[:-1], rng.choice([*[None] * 12, "17", "-4"])
            ),
        }
        hot_key = {
            "supplier": "Acme Ltd",
            "amount": "100",
            "date_of_payment": "2023-03-28",
        }
        return values | hot_key if rng.random() < 1 / 3 else values

    lines = [generate_line() for _ in range(count)]
    overrides = [
        {},
        {"invoice_number": "2.5"},
        {"supplier": "acme ltd "},
        {"supplier_type": "Grant"},
    ]
    return lines + [
        line | rng.choice(overrides) for line in rng.choices(lines, k=count // 5)
    ]


def _random_files(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    def generate_csv(encoding: str = "latin-1") -> bytes:
        columns = rng.sample([*SOURCE_COLUMNS, "ref. no"], rng.choice([15, 19]))
        format_header = rng.choice([str.title, str.upper, " {} ".format])
        records = [
            [line.get(name, "7") for name in columns] for line in _random_lines(rng, 30)
        ]
        records += [[], ["too", "few"], [*records[0], "too many"]]
        rng.shuffle(records)
        header = [format_header(name.replace("_", " ")) for name in columns]
        return csv_bytes([header, *records], rng.choice(["\n", "\r\n"]), encoding)

    base_filenames = ["a.csv", "b +late.csv", "c 100%25.csv", "d [1] {x,y}.csv"]
    files = {name: generate_csv() for name in base_filenames}
    files |= {
        "copy (1).csv": files["a.csv"],
        "notes.txt": files["a.csv"],
        "upper.CSV": generate_csv(),
        "utf8.csv": generate_csv("utf-8"),
        "unterminated.csv": b"\r\n\n" + generate_csv().rstrip(b"\r\n"),
        "header only.csv": b'"Supplier",Never Filled\n',
        "blank.csv": b"\r\n\n",
        "empty.csv": b"",
        "empty too.csv": b"",
    }
    return [(name, rng.choice(timestamps), content) for name, content in files.items()]
