"""Publish the clean ledger as dashboard KPI tables and a CSV extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from outlay.operators.kpis import kpi_reports
from outlay.plans.totals import union_by_name
from outlay.sources.extract import write_extract
from outlay.sources.store import Store

EXTRACT = "extract"

# Maps each KPI report to its key column, or None for single-row reports.
REPORT_ITEMS = {
    "headline_kpis": None,
    "top_suppliers": "supplier",
    "supplier_concentration": None,
    "monthly_trend": "payment_month",
    "expense_tiers": "expense_type",
}


def publish_kpis(clean: DataFrame, store: Store) -> None:
    """Overwrite the five KPI tables in one commit so dashboards never mix data from two runs."""
    with store.replace() as change:
        change.write_all(kpi_reports(clean))


def read_published_metrics(store: Store) -> DataFrame:
    """Return all stored KPI metrics in long format: ``(report, item, metric, value, tier)``."""
    commits = store.commits()

    def unpivot_report(name: str, key_column: str | None) -> DataFrame:
        report = store.read(name, commits)
        metrics = [
            field.name
            for field in report.schema
            if isinstance(field.dataType, NumericType)
        ]
        return report.select(
            lit(name).alias("report"),
            (col(key_column) if key_column else lit(None)).cast("string").alias("item"),
            (col("tier") if "tier" in report.columns else lit(None)).alias("tier"),
            *[col(metric).cast("double") for metric in metrics],
        ).unpivot(["report", "item", "tier"], metrics, "metric", "value")

    reports = [
        unpivot_report(name, key_column) for name, key_column in REPORT_ITEMS.items()
    ]
    return union_by_name(*reports).select("report", "item", "metric", "value", "tier")


def export_extract(clean: DataFrame, store: Store) -> int:
    """Overwrite the CSV extract in ``store.folder(EXTRACT)`` and return its row count.

    For a single file at a fixed path, use :func:`outlay.sources.extract.write_extract_file`.
    """
    with store.replace() as change:
        return write_extract(clean, change.folder(EXTRACT))
