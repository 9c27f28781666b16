"""End-to-end CLI tests, from a folder of synthetic files to reports and an extract."""

from pathlib import Path

import pytest

from outlay.cli import main
from tests.builders import write_files

JANUARY_FILES = {
    "2024-01.csv": b'Date of Payment,Supplier,Amount\n9/1/2024,Caf\xe9,"\xa32,500,000"\n'
}
FEBRUARY_FILES = {
    "2024-02.csv": b"Supplier,Ref. No,Amount\nBolt,7,500000\nBolt,8,n/a\n"
}


@pytest.fixture
def outlay(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def read_extract_lines(output: str) -> list[str]:
    return Path(output.split()[-1]).read_text(encoding="utf-8").splitlines()[1:]


def test_run_prints_reports_and_extract_path(outlay, tmp_path):
    input_dir = write_files(tmp_path / "in", JANUARY_FILES)
    extract_path = tmp_path / "spend.csv"
    output = outlay("run", input_dir, tmp_path / "out", "--extract", extract_path)
    assert "|CAFÉ    |2.5    |1   |" in output
    expected = ["2024-01-09,2024-01-01,CAFÉ,,,Unknown,,2500000.00,,"]
    assert read_extract_lines(output) == expected

    write_files(tmp_path / "in", FEBRUARY_FILES)
    with pytest.raises(SystemExit, match="^outlay: 1 file.* refused.*2024-02.csv.*n/a"):
        outlay(
            "run",
            input_dir,
            tmp_path / "out",
            "--extract",
            extract_path,
            "--fail-on-refusal",
        )
    assert read_extract_lines(output) == expected


def test_run_accepts_column_date_format_labels_and_strict_options(outlay, tmp_path):
    custom_csv = (
        b"Paid On,Net=Value,Expense Type\n02-01-2024,5,EXP 1\n02-01-2024,5,EXP 2"
    )
    labels_path = tmp_path / "labels.csv"
    labels_path.write_text("accounting_label,readable_label\nEXP 1,Rent\nEXP 2,Rent\n")
    output = outlay(
        *(
            "run",
            write_files(tmp_path / "in", {"own.csv": custom_csv} | FEBRUARY_FILES),
            tmp_path / "out",
        ),
        *("--column", "Paid On=date_of_payment", "--column", "Net=Value=amount"),
        *("--date-format", "dd-MM-yyyy", "--labels", labels_path, "--strict"),
        *("--extract", tmp_path / "spend.csv"),
    )
    assert (
        read_extract_lines(output)
        == ["2024-01-02,2024-01-01,,Rent,,Unknown,,5.00,,"] * 2
    )
    assert "n/a" in outlay(
        "show", tmp_path / "out", "file_verdicts", "malformed_records"
    )


def test_pipeline_steps_run_incrementally(outlay, tmp_path):
    raw_dir = tmp_path / "raw"
    clean_dir = tmp_path / "clean"
    outlay("load", write_files(tmp_path / "in", JANUARY_FILES), raw_dir)
    outlay("clean", raw_dir, clean_dir)
    assert "Loaded 1 new" in outlay(
        "load", write_files(tmp_path / "in", FEBRUARY_FILES), raw_dir
    )
    assert outlay("clean", raw_dir, clean_dir) == outlay("clean", raw_dir, clean_dir)
    assert outlay("show", clean_dir) == "Tables: clean, control_totals, quarantine\n"
    assert "BOLT" in outlay("show", clean_dir, "clean")
    assert "1500000.0" in outlay("kpis", clean_dir, tmp_path / "kpis")
    assert "|   held|    1|" in outlay("replay", clean_dir, "--credits")
    assert (
        len(
            read_extract_lines(
                outlay("export", clean_dir, tmp_path / "all.csv", "--single-file")
            )
        )
        == 2
    )


def test_queries_are_listed_and_run_by_name(spark, outlay, awkward_dir, tmp_path):
    assert "The ten recipients" in outlay("list")
    outlay("query", "top_suppliers", awkward_dir, "--save-to", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit):
        outlay("query", "no_such_query", awkward_dir)


def test_missing_path_exits_with_one_line_error(outlay, tmp_path):
    with pytest.raises(SystemExit, match="^outlay: .*Path does not exist.*missing"):
        outlay("run", tmp_path / "missing", tmp_path / "out")
    with pytest.raises(SystemExit, match="^outlay: Nothing has been committed"):
        outlay("kpis", tmp_path / "missing", tmp_path / "out")
