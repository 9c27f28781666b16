"""Outlay CLI: ``python -m outlay <command>``, or ``spark-submit`` with the same arguments."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from outlay import queries
from outlay.jobs.analysis_run import run_spend_analysis
from outlay.jobs.cleaning import (
    CLEAN,
    CONTROL_TOTALS,
    RefusedFiles,
    replay_quarantine,
    update_clean_ledger,
)
from outlay.jobs.loading import load_new_files
from outlay.jobs.publishing import EXTRACT, REPORT_ITEMS, export_extract, publish_kpis
from outlay.operators.cleaning import ReadingRules
from outlay.schema import SOURCE_COLUMNS
from outlay.session import build_session
from outlay.sources.csv_files import LATIN_1
from outlay.sources.drop_folder import DropFolder
from outlay.sources.extract import read_extract, write_extract_file
from outlay.sources.store import Store

_MAX_ROWS_SHOWN = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    if command is not _list:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    try:
        command(**options)
    except (AnalysisException, OSError, RefusedFiles) as error:
        raise SystemExit(f"outlay: {str(error).splitlines()[0]}") from error


def query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries in :mod:`outlay.queries`, keyed by name."""
    topics = [
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    ]
    modules = [
        import_module(f"outlay.queries.{name}") for name in topics if name != "stages"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(
    spark: SparkSession,
    folder: str,
    output: str,
    columns: list[tuple[str, str]],
    labels: str | None,
    extract_path: str | None,
    **options,
) -> None:
    """Load, profile, clean, audit, report and export a folder of CSV files."""
    summary = run_spend_analysis(
        spark,
        folder,
        output,
        column_names=dict(columns),
        labels=_read_labels(spark, labels) if labels else None,
        extract_path=extract_path,
        **options,
    )
    _show(spark, output, REPORT_ITEMS)
    summary.show(vertical=True)
    _show(spark, output, [])
    print(f"Extract: {extract_path or Store(spark, output).folder(EXTRACT)}")


def _load(spark: SparkSession, folder: str, output: str, encoding: str) -> None:
    """Append the CSV files of a folder that are not loaded yet to a raw store."""
    loaded = load_new_files(DropFolder(spark, folder, encoding), Store(spark, output))
    print(f"Loaded {loaded:,} new files")


def _clean(spark: SparkSession, raw_store: str, output: str) -> None:
    """Build a clean store from a raw store, or merge new loads incrementally."""
    update_clean_ledger(Store(spark, raw_store), Store(spark, output))
    _show(spark, output, [CONTROL_TOTALS])


def _replay(
    spark: SparkSession, clean_store: str, date_formats: list[str], credits: bool
) -> None:
    """Reprocess a clean store's quarantine with relaxed parsing rules and merge recovered rows."""
    rules = ReadingRules(tuple(date_formats), credits)
    replay_quarantine(Store(spark, clean_store), rules).groupBy(
        "outcome"
    ).count().show()


def _kpis(spark: SparkSession, clean_store: str, output: str) -> None:
    """Publish the five KPI reports of a clean store."""
    publish_kpis(_read_clean_ledger(spark, clean_store), Store(spark, output))
    _show(spark, output, ["headline_kpis"])


def _export(
    spark: SparkSession, clean_store: str, output: str, single_file: bool
) -> None:
    """Export a clean store as date-ordered CSV."""
    clean = _read_clean_ledger(spark, clean_store)
    if single_file:
        print(f"Exported {write_extract_file(clean, output):,} rows to {output}")
    else:
        store = Store(spark, output)
        print(
            f"Exported {export_extract(clean, store):,} rows to {store.folder(EXTRACT)}"
        )


def _show(spark: SparkSession, store: str, tables: Iterable[str]) -> None:
    """Print the first rows of the given tables, or list the store's tables if none are given."""
    source = Store(spark, store)
    if not tables:
        print("Tables:", ", ".join(source.table_names()))
    for name in tables:
        print(name)
        if name == EXTRACT:
            table = read_extract(spark, source.folder(EXTRACT))
        else:
            table = source.read(source.describe(name))
        table.show(_MAX_ROWS_SHOWN, truncate=False)


def _query(spark: SparkSession, name: str, data_dir: str, save_to: str | None) -> None:
    """Run a built-in query on a data folder."""
    result = query_catalog()[name](spark, data_dir)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(_MAX_ROWS_SHOWN, truncate=False)


def _list() -> None:
    """List the built-in queries."""
    for name, function in query_catalog().items():
        print(f"{name:<28}{inspect.getdoc(function)}")


def _read_clean_ledger(spark: SparkSession, clean_store: str) -> DataFrame:
    # A mistyped path would be read as an empty ledger and overwrite valid reports with empty ones.
    store = Store(spark, clean_store)
    if not store.commits():
        raise FileNotFoundError(f"Nothing has been committed to {clean_store}")
    return store.read(CLEAN)


def _read_labels(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"', multiLine=True)
    return spark.read.parquet(path)


def _header_and_column(text: str) -> tuple[str, str]:
    header, _, name = text.rpartition("=")
    if not header or name not in SOURCE_COLUMNS:
        raise argparse.ArgumentTypeError(
            f"COLUMN must be one of {', '.join(SOURCE_COLUMNS)}"
        )
    return header, name


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "outlay", description="Analyse published payment ledgers."
    )
    commands = parser.add_subparsers(required=True)
    argument_options = {
        "name": {"choices": query_catalog(), "metavar": "name"},
        "tables": {"nargs": "*"},
        "--encoding": {
            "default": LATIN_1,
            "help": "of the CSV files (default: %(default)s)",
        },
        "--column": {
            "dest": "columns",
            "action": "append",
            "default": [],
            "type": _header_and_column,
            "metavar": "HEADER=COLUMN",
            "help": "read this header as that source column, such as 'Net Value=amount'",
        },
        "--date-format": {
            "dest": "date_formats",
            "action": "append",
            "default": [],
            "metavar": "PATTERN",
            "help": "also read dates written like this, such as d-M-yyyy",
        },
        "--credits": {
            "action": "store_true",
            "help": "read '(5)' and '5 CR' as minus five",
        },
        "--strict": {
            "action": "store_true",
            "help": "leave out files with an unreadable value",
        },
        "--fail-on-refusal": {
            "action": "store_true",
            "help": "stop if there is such a file",
        },
        "--labels": {
            "help": "a CSV or Parquet table of accounting_label and readable_label"
        },
        "--extract": {
            "dest": "extract_path",
            "help": "keep the extract as one file at this path",
        },
        "--single-file": {
            "action": "store_true",
            "help": "write one file, at the path given",
        },
        "--save-to": {"help": "write the whole result to this new Parquet folder"},
    }
    command_arguments = {
        _run: [
            *("folder", "output", "--encoding", "--column", "--date-format"),
            *("--strict", "--fail-on-refusal", "--labels", "--extract"),
        ],
        _load: ["folder", "output", "--encoding"],
        _clean: ["raw_store", "output"],
        _replay: ["clean_store", "--date-format", "--credits"],
        _kpis: ["clean_store", "output"],
        _export: ["clean_store", "output", "--single-file"],
        _show: ["store", "tables"],
        _query: ["name", "data_dir", "--save-to"],
        _list: [],
    }
    for command, names in command_arguments.items():
        doc = inspect.getdoc(command)
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        for name in names:
            subparser.add_argument(name, **argument_options.get(name, {}))
    return parser
