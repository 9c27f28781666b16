"""End-to-end analysis job: build reports and an extract from a folder of monthly CSV files."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from outlay.jobs.cleaning import FILE_VERDICTS, QUARANTINE, require_no_rejected_files
from outlay.jobs.labels import REJECTED_LABELS
from outlay.jobs.loading import RAW, write_raw
from outlay.jobs.profiling import PROFILE_SUMMARY, write_profile
from outlay.jobs.publishing import EXTRACT
from outlay.operators.categories import map_labels, rejected_labels
from outlay.operators.cleaning import (
    LINE_KEY_COLUMNS,
    ReadingRules,
    file_verdicts,
    select_valid_lines,
    select_invalid_lines,
    with_month,
    with_parsed_values,
)
from outlay.operators.duplicates import (
    PAYMENT_KEYS,
    duplicate_candidates,
    duplicate_summary,
    split_payments,
)
from outlay.operators.kpis import kpi_reports
from outlay.operators.reconciliation import amount_sanity
from outlay.plans.concurrency import run_concurrently
from outlay.plans.joins import lookup
from outlay.plans.sieve import Sieve
from outlay.plans.totals import combine_aggregates, union_by_name
from outlay.schema import CLEAN_COLUMNS, RAW_COLUMNS
from outlay.sources.csv_files import LATIN_1
from outlay.sources.drop_folder import DropFolder
from outlay.sources.extract import (
    require_replaceable,
    write_extract,
    write_extract_file,
)
from outlay.sources.store import Change, Store

STANDARDIZED = "standardized"
CONSOLIDATED = "consolidated"
UNREADABLE_FILES = "unreadable_files"
RUN_SUMMARY = "run_summary"

_log = logging.getLogger(__name__)


def run_spend_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    encoding: str = LATIN_1,
    *,
    column_names: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = (),
    loaded_lines: DataFrame | None = None,
    strict: bool = False,
    fail_on_refusal: bool = False,
    labels: DataFrame | None = None,
    extract_path: str | None = None,
) -> DataFrame:
    """Load, profile, clean, audit, report and export. Returns the run's one-row summary.

    All tables are written to the store at ``output_folder`` in a single commit. An interrupted
    run leaves the previous results intact, and the next run fully overwrites them.

    - ``column_names`` maps publisher-specific headers to source columns.
    - ``date_formats`` lists additional Spark datetime patterns for parsing dates.
    - ``loaded_lines`` is a raw ledger to analyse together with the folder. Each clean row's
      ``source`` then records whether it came from the ``table``, the ``folder`` or ``both``.
    - ``strict`` excludes every file with an unparseable date or amount. ``fail_on_refusal``
      instead raises :class:`RefusedFiles` if there is such a file.
    - ``labels`` maps ``accounting_label`` to ``readable_label`` in the reports and the extract.
    - ``extract_path`` writes the extract to a single CSV file instead of part files in the store.
      The file is replaced after the other outputs are written, just before the commit.
    """

    def clean_and_report(change: Change, parsed: DataFrame) -> int:
        lines = _write_standardized(change, parsed, strict, fail_on_refusal)
        # All duplicate types match on the payment keys, so only compare rows with repeated keys.
        repeats, singles = Sieve.of_repeats(lines, PAYMENT_KEYS).split(lines)
        report_task = partial(
            _write_reports,
            change,
            repeats,
            singles,
            labels,
            with_extract=not extract_path,
        )
        return run_concurrently(
            spark, report_task, partial(_write_audits, change, lines, repeats, singles)
        )[0]

    if extract_path:
        require_replaceable(spark, extract_path)
    store = Store(spark, output_folder)
    with store.replace() as change:
        write_raw(
            change, DropFolder(spark, input_folder, encoding).parse(), column_names
        )
        raw = change.read(RAW).withColumn("from_folder", lit(True))
        if loaded_lines is not None:
            raw = union_by_name(
                raw, loaded_lines.select(*RAW_COLUMNS, lit(False).alias("from_folder"))
            )
        parsed = with_parsed_values(raw, ReadingRules(tuple(date_formats)))
        _, rows_exported = run_concurrently(
            spark,
            partial(write_profile, change, raw.drop("from_folder")),
            partial(clean_and_report, change, parsed),
        )
        if extract_path:
            rows_exported = write_extract_file(change.read(CONSOLIDATED), extract_path)
        change.write(RUN_SUMMARY, _build_run_summary(change, rows_exported))
    return store.read(RUN_SUMMARY)


def _write_standardized(
    change: Change, parsed: DataFrame, strict: bool, fail_on_refusal: bool
) -> DataFrame:
    """Write valid rows, quarantined rows and file validation results; return the accepted rows."""
    change.write_all(
        {
            STANDARDIZED: select_valid_lines(parsed, "filename", "from_folder"),
            QUARANTINE: select_invalid_lines(parsed).drop("from_folder"),
        }
    )
    standardized = change.read(STANDARDIZED)
    all_lines = union_by_name(change.read(QUARANTINE), standardized.select("filename"))
    change.write(FILE_VERDICTS, file_verdicts(all_lines))
    file_results = change.read(FILE_VERDICTS)
    if fail_on_refusal:
        require_no_rejected_files(file_results)
    rejected = file_results.filter("NOT accepted").select("filename")
    return (
        lookup(standardized, rejected, ["filename"], "anti") if strict else standardized
    )


def _write_audits(
    change: Change, standardized: DataFrame, repeats: DataFrame, singles: DataFrame
) -> None:
    """Write the audit tables. They detect duplicates, so they use rows before deduplication."""
    invalid_counts = (
        change.read(QUARANTINE).groupBy("filename").agg(count("*").alias("rows"))
    )
    change.write_all(
        {
            "amount_sanity": amount_sanity(repeats, singles),
            "duplicate_candidates": duplicate_candidates(repeats),
            "duplicate_summary": duplicate_summary(repeats),
            "split_payments": split_payments(standardized),
            UNREADABLE_FILES: change.read(FILE_VERDICTS).join(
                invalid_counts, invalid_counts.columns, "semi"
            ),
        }
    )
    if example := change.read(UNREADABLE_FILES).first():
        _log.warning(
            "No line of %s is readable; see %s", example.filename, UNREADABLE_FILES
        )


def _write_reports(
    change: Change,
    repeats: DataFrame,
    singles: DataFrame,
    labels: DataFrame | None,
    with_extract: bool,
) -> int:
    """Write the clean rows, KPI reports and optional extract; return the exported row count."""
    only_folder = F.min("from_folder")
    any_folder = F.max("from_folder")
    group_source = (
        when(only_folder, "folder").when(any_folder, "both").otherwise("table")
    )
    deduplicated = repeats.groupBy(*LINE_KEY_COLUMNS).agg(group_source.alias("source"))
    source = when(col("from_folder"), "folder").otherwise("table")
    clean = with_month(
        union_by_name(deduplicated, singles.withColumn("source", source)), "source"
    )
    if labels is not None:
        change.write(REJECTED_LABELS, rejected_labels(labels))
        clean = map_labels(clean, labels).drop("mapped")
    change.write(CONSOLIDATED, clean)
    clean = change.read(CONSOLIDATED)
    _, rows_exported = run_concurrently(
        clean.sparkSession,
        lambda: change.write_all(kpi_reports(clean)),
        lambda: write_extract(clean, change.folder(EXTRACT)) if with_extract else 0,
    )
    return rows_exported


def _build_run_summary(change: Change, rows_exported: int) -> DataFrame:
    """Build the row count reconciliation and headline KPIs from the written tables.

    In strict mode, every row of a rejected file counts towards ``bad_rows``.
    """
    return combine_aggregates(
        change.read("headline_kpis"),
        change.read("supplier_concentration"),
        change.read(PROFILE_SUMMARY).selectExpr("files", "total_rows AS raw_rows"),
        change.read("amount_sanity").agg(F.max("rows").alias("standardized_rows")),
    ).select(
        "files",
        "raw_rows",
        (col("raw_rows") - col("standardized_rows")).alias("bad_rows"),
        (col("standardized_rows") - col("transactions")).alias("rows_removed"),
        "transactions",
        "suppliers",
        "total_spend_bn",
        "avg_transaction",
        "top10_pct",
        "top50_pct",
        lit(rows_exported).cast("long").alias("rows_exported"),
    )
