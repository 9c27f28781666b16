"""Tests for reading CSV files and writing the extract. The malformed files are synthetic."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outlay.operators.source_files import audit_source_files, header_layouts
from outlay.schema import CLEAN_COLUMNS
from outlay.sources.archive import parse_archive
from outlay.sources.csv_files import align_columns, malformed_records, to_raw_lines
from outlay.sources.drop_folder import DropFolder
from outlay.sources.extract import read_extract, write_extract, write_extract_file
from tests.builders import collect_multiset, make_clean_ledger, rows, table, write_files
from tests.made_up_data import csv_bytes
from tests.metrics import logged_tasks

EDGE_CASE_CHARS = [
    '"',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\t",
    "\x00",
    "\x85",
    "£",
    "é",
    "#",
    "a",
]
ABC = ["a", "b", "c"]

fields = st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=5).map("".join)


def parse_test_archive(spark, files: dict[str, bytes], **options):
    archive_df = table(spark, "filename string, file_bytes binary", files.items())
    return parse_archive(archive_df, **options)


def expected_loaded_records(records: list) -> Counter:
    return Counter(tuple(field or None for field in record) for record in records)


def random_records(count: int) -> list[list[str]]:
    rng = random.Random(count)
    return [
        [
            str(i),
            *[
                "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(5)))
                for _ in range(2)
            ],
        ]
        for i in range(count)
    ]


def test_columns_are_aligned_by_header_name(spark, tmp_path):
    files = {
        "a.csv": b"Supplier,Amount\r\nCaf\xe9,\xa35\r\n",
        "b +100% [x].csv": b' AMOUNT ,Ref. No,"supplier",date_of_payment,Filename\n6,7,"",8,9',
        "header only.csv": b"Unused\n",
        "empty.csv": b"",
        "notes.txt": b"Supplier\nnot loaded\n",
    }
    raw_df = to_raw_lines(
        DropFolder(spark, write_files(tmp_path / "in [1]", files)).parse()
    )
    loaded_lines = raw_df.sort("amount").toArrow().to_pylist()
    populated_fields = [
        {name: value for name, value in line.items() if value} for line in loaded_lines
    ]
    assert populated_fields == [
        {
            "filename": "b +100% [x].csv",
            "amount": "6",
            "other_columns": [
                {"name": "ref. no", "value": "7"},
                {"name": "date_of_payment", "value": "8"},
                {"name": "filename", "value": "9"},
            ],
        },
        {"filename": "a.csv", "supplier": "Café", "amount": "£5"},
    ]


def test_header_alias_applies_only_when_standard_header_is_missing(spark):
    files = {"own.csv": b"net value \n1", "both.csv": b"Net Value,Amount\n2,\n3,4"}
    raw_df = to_raw_lines(parse_test_archive(spark, files), {" NET Value": "amount"})
    expected = [("1", None), (None, "2"), ("4", "3")]
    assert collect_multiset(
        raw_df.selectExpr("amount", "other_columns[0].value")
    ) == Counter(expected)
    with pytest.raises(ValueError, match="no source column"):
        to_raw_lines(parse_test_archive(spark, files), {"Net Value": "total"})


def test_records_with_wrong_field_count_are_reported_as_malformed(spark):
    chunks_df = parse_test_archive(
        spark, {"f.csv": b'\na,b,c\n\n1,2\n \n""\n,,\r\n\r\n1,2,3,\n1,2,3'}
    )
    assert collect_multiset(
        align_columns(chunks_df, ABC), *ABC
    ) == expected_loaded_records([["", "", ""], ["1", "2", "3"]])
    malformed = [fields for (fields,) in rows(malformed_records(chunks_df), "fields")]
    assert malformed == [["1", "2"], [" "], [""], ["1", "2", "3", ""]]


def test_unbalanced_quote_does_not_corrupt_other_records(spark):
    chunks_df = parse_test_archive(
        spark, {"f.csv": b'a,b,c\n1,5" pipe,x\n2,"y,z",x\n3,"never closed,x\n4,w,x'}
    )
    expected = [("1", '5" pipe'), ("2", "y,z"), ("3", '"never closed'), ("4", "w")]
    assert rows(align_columns(chunks_df, ABC), "a", "b") == expected


@given(
    st.lists(st.tuples(fields, fields, fields), min_size=20),
    st.sampled_from(["\n", "\r\n"]),
)
def test_loading_preserves_arbitrary_values(spark, records, line_terminator):
    chunks_df = parse_test_archive(
        spark, {"f.csv": csv_bytes([list(ABC), *records], line_terminator)}
    )
    assert collect_multiset(
        align_columns(chunks_df, ABC), *ABC
    ) == expected_loaded_records(records)


def test_very_long_field_is_not_truncated(spark):
    records = [["1", 'a "long",\nfield ' * 50_000, "x" * 500_000]]
    chunks_df = parse_test_archive(spark, {"f.csv": csv_bytes([list(ABC), *records])})
    assert collect_multiset(
        align_columns(chunks_df, ABC), *ABC
    ) == expected_loaded_records(records)


def test_large_files_are_split_across_tasks_on_record_boundaries(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    first = random_records(500)
    second = random_records(200)
    small = random_records(3)
    first[250][1] = "longer than a split " * 100 + "\n" + "and again " * 200 + "\nend"
    files = {
        "first.csv": b"\n" * 40 + csv_bytes([list(ABC), *first]),
        "second.csv": csv_bytes(
            [["C", "B", "A"], *[r[::-1] for r in second]], "\n"
        ).rstrip(b"\n"),
        "small.csv": csv_bytes([list(ABC), *small]),
    }
    input_dir = write_files(tmp_path / "in", files)
    chunks_df = DropFolder(spark, input_dir, piece_bytes=2048).parse()
    assert collect_multiset(
        align_columns(chunks_df, ABC), *ABC
    ) == expected_loaded_records(first + second + small)
    assert malformed_records(chunks_df).isEmpty()
    assert max(len(records) for (records,) in rows(chunks_df, "records")) <= 12
    assert collect_multiset(header_layouts(chunks_df), "layout", "files") == Counter(
        [("a|b|c", 2), ("c|b|a", 1)]
    )


def test_files_added_after_listing_are_deferred_to_next_load(spark, tmp_path):
    content = csv_bytes([list(ABC), *random_records(20)])
    folder = DropFolder(
        spark, write_files(tmp_path / "in", {"a.csv": content}), piece_bytes=9
    )
    assert rows(folder.listing()) == [("a.csv", len(content))]
    write_files(tmp_path / "in", {"large.csv": content, "small.csv": b"a\n1\n"})
    assert collect_multiset(align_columns(folder.parse(), ABC), "filename") == {
        ("a.csv",): 20
    }


def test_large_archived_file_is_split_despite_unbalanced_quote(spark):
    records = [[str(i), "x", "y"] for i in range(300)]
    content = b'a,b,c\n0,5" pipe,z\n' + csv_bytes(records)
    chunks_df = parse_test_archive(spark, {"f.csv": content}, piece_bytes=100)
    assert collect_multiset(
        align_columns(chunks_df, ABC), *ABC
    ) == expected_loaded_records([["0", '5" pipe', "z"], *records])
    assert max(len(records) for (records,) in rows(chunks_df, "records")) < 40


def make_ambiguous_quotes_csv(seed: int) -> bytes:
    """Build a CSV with unbalanced quotes before multiline fields, some of which mimic records."""
    embedded_csv = '"' + "GHOST,y,1000\n" * 150 + '"'
    values = [
        "",
        "x",
        '5" pipe',
        'a""b',
        'c"',
        '""',
        '"two\r\nlines"',
        '"\n"',
        '",""\n"",\n"',
    ]
    rng = random.Random(seed)
    records = [
        rng.choices([*values, embedded_csv], [20] * len(values) + [2], k=3)
        for _ in range(120)
    ]
    lines = (
        ",".join(record) + rng.choice(["\n", "\r\n", "\n\n"])
        for record in [ABC, *records]
    )
    return "".join(lines).encode()


@pytest.mark.parametrize("piece_bytes", [1, 37, 1024, 1_000_000])
@pytest.mark.parametrize("source", ["folder", "table"])
def test_parsed_records_match_csv_module_for_any_chunk_size(
    spark, tmp_path, source, piece_bytes
):
    filenames = ["a.csv", "_b.csv", ".c.csv", "d 10:30.csv", "_e=f:%20.csv"]
    files = {
        name: make_ambiguous_quotes_csv(seed) for seed, name in enumerate(filenames)
    }
    if source == "folder":
        input_dir = write_files(tmp_path / "in 5%", files)
        chunks_df = DropFolder(spark, input_dir, piece_bytes=piece_bytes).parse()
    else:
        chunks_df = parse_test_archive(spark, files, piece_bytes=piece_bytes)
    assert collect_multiset(align_columns(chunks_df, ABC)) == expected_loaded_records(
        [name, *record]
        for name, content in files.items()
        for record in csv.reader(io.StringIO(content.decode(), newline=""))
        if record not in ([], ABC)
    )


@pytest.mark.parametrize("piece_bytes", [8, 1_000_000])
@pytest.mark.parametrize(
    ("encoding", "first_name"), [("latin-1", "ï»¿a"), ("utf-8", "a")]
)
def test_byte_order_mark_handling_is_independent_of_chunk_size(
    spark, configure, tmp_path, encoding, first_name, piece_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": 16})
    plain_csv = b"a,b\r\n1,2\r\n\n3,4\n5,6"
    files = {"plain.csv": plain_csv, "ended.csv": plain_csv + b"\n"}
    files |= {
        f"marked {name}": b"\xef\xbb\xbf" + content for name, content in files.items()
    }
    chunks_df = DropFolder(
        spark, write_files(tmp_path / "in", files), encoding, piece_bytes
    ).parse()
    assert collect_multiset(
        chunks_df.selectExpr("filename", "header[0]", "explode(records)")
    ) == Counter(
        (name, first_name if name.startswith("marked") else "a", record)
        for name in files
        for record in ("1,2", "3,4", "5,6")
    )


def test_unterminated_quote_does_not_merge_records_or_prevent_chunking(spark):
    records = [[str(i), "x", "y"] for i in range(300)]
    chunks_df = parse_test_archive(
        spark, {"f.csv": b'a,b,c\n0,"open,z\n' + csv_bytes(records)}, piece_bytes=100
    )
    assert collect_multiset(
        align_columns(chunks_df, ABC), *ABC
    ) == expected_loaded_records([["0", '"open', "z"], *records])
    assert max(len(records) for (records,) in rows(chunks_df, "records")) < 40


def test_common_encoding_aliases_are_accepted(spark):
    files = {"f.csv": "é\n".encode()}
    assert rows(parse_test_archive(spark, files, encoding="utf8"), "header") == [
        (["é"],)
    ]
    assert rows(parse_test_archive(spark, files, encoding="latin-1"), "header") == [
        (["ã©"],)
    ]
    with pytest.raises(ValueError, match="Unsupported encoding"):
        parse_test_archive(spark, files, encoding="utf-16")


def test_drop_folder_can_be_audited_in_place(spark, tmp_path):
    files = {
        "a.csv": b"\xa35",
        "b.txt": b"\xa35",
        "_c.csv": "£5".encode(),
        "d.csv": b"",
    }
    audit_df = audit_source_files(
        DropFolder(spark, write_files(tmp_path / "in", files)).contents()
    )
    assert sorted(rows(audit_df)) == [
        ("_c.csv", 3, 2, "utf8", None),
        ("a.csv", 2, 1, "latin1", None),
        ("b.txt", 2, 1, "latin1", "a.csv"),
        ("d.csv", 0, 0, "empty", None),
    ]


def read_exported_records(output_dir: Path) -> list[list[list[str]]]:
    def read_part_file(part_file: Path) -> list[list[str]]:
        with part_file.open(encoding="utf-8", newline="") as f:
            header, *data = csv.reader(f)
        assert header == list(CLEAN_COLUMNS)
        return data

    return [read_part_file(part_file) for part_file in sorted(output_dir.glob("*.csv"))]


@pytest.mark.parametrize("single_file", [False, True])
def test_extract_is_sorted_by_date_across_part_files(
    spark, like_a_cluster, tmp_path, single_file
):
    dates = (
        [None] * 20
        + ["2024-02-02"] * 300
        + [f"2024-{n % 12 + 1:02}-10" for n in range(80)]
    )
    clean_df = make_clean_ledger(
        spark, "payment_date amount", [(d, 123456789) for d in dates]
    )
    write_fn, path = (
        (write_extract_file, "out/all.csv") if single_file else (write_extract, "out")
    )
    assert write_fn(clean_df, str(tmp_path / "new" / path)) == 400
    parts = read_exported_records(tmp_path / "new" / "out")
    assert [record[0] for part in parts for record in part] == sorted(dates[20:]) + [
        ""
    ] * 20
    assert parts[0][0][7] == "123456789.00"
    assert len(parts) == 1 if single_file else max(map(len, parts)) < 150


def test_extract_round_trips_edge_case_values(spark, tmp_path):
    values = [
        a + b
        for a in [*EDGE_CASE_CHARS, "007", "ẞ", "null"]
        for b in ["", *EDGE_CASE_CHARS]
    ] + ["x" * 99_999]
    clean_df = make_clean_ledger(
        spark, "supplier description", [(value, value) for value in values]
    )
    write_extract(clean_df, str(tmp_path / "out"))
    written_records = [
        record for part in read_exported_records(tmp_path / "out") for record in part
    ]
    assert Counter((r[2], r[9]) for r in written_records) == Counter(
        zip(values, values)
    )
    assert collect_multiset(
        read_extract(spark, str(tmp_path / "out"))
    ) == collect_multiset(clean_df)


def test_rerun_overwrites_only_the_extract_file(spark, tmp_path):
    unrelated_file = tmp_path / "notes.csv"
    path = tmp_path / "spend [live].csv"
    unrelated_file.write_text("somebody else's file")
    for amounts in ([(1,), (2,)], [(3,)], []):
        assert write_extract_file(
            make_clean_ledger(spark, "amount", amounts), str(path)
        ) == len(amounts)
        assert sorted(rows(read_extract(spark, str(path)), "amount")) == amounts
    for existing_path in (unrelated_file, tmp_path):
        with pytest.raises(OSError, match="not an extract|is a folder"):
            write_extract_file(
                make_clean_ledger(spark, "amount", []), str(existing_path)
            )
    assert sorted(tmp_path.iterdir()) == [unrelated_file, path]
    assert unrelated_file.read_text() == "somebody else's file"


def test_large_extract_file_is_read_in_parallel(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    descriptions = [(f'{n} "{"x" * 500}",\n' * 10,) for n in range(2000)]
    clean_df = make_clean_ledger(spark, "description", descriptions)
    path = tmp_path / "spend.csv"
    write_extract_file(clean_df, str(path))
    with logged_tasks(spark) as tasks:
        actual = collect_multiset(read_extract(spark, str(path)))
    assert (
        max(task["Input Metrics"]["Bytes Read"] for task in tasks)
        < path.stat().st_size / 4
    )
    assert actual == collect_multiset(clean_df)


def test_chunked_extract_read_preserves_edge_case_values(
    spark, like_a_cluster, tmp_path
):
    values = [
        a + b
        for a in [*EDGE_CASE_CHARS, "007", "ẞ", "null"]
        for b in ["", *EDGE_CASE_CHARS]
    ] + [None]
    lines = [(value, value, "0202-01-31", "-0.05") for value in values] + [(None,) * 4]
    clean_df = make_clean_ledger(
        spark, "supplier description payment_date amount", lines
    )
    path = tmp_path / "spend [live].dat"
    write_extract_file(clean_df, str(path))
    extract_df = read_extract(spark, str(path), piece_bytes=100)
    assert extract_df.dtypes == clean_df.dtypes and collect_multiset(
        extract_df
    ) == collect_multiset(clean_df)

    path.write_bytes(path.read_bytes() + b"2024-01-15,cut short\n")
    with pytest.raises(Exception, match="Malformed record: 2024-01-15,cut short"):
        read_extract(spark, str(path), piece_bytes=100).collect()
