"""Rebuild the business reports and keep each as a table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.jobs import activity, orders, places, preferences
from pantry.plans.orders import URGENT_ORDER_REPORT_SQL
from pantry.plans.places import AFFECTED_CUSTOMER_DISTANCES_DEDUP_SQL, NEAREST_SUPPLIER_SQL
from pantry.plans.preferences import RECIPE_RECOMMENDATION_SQL
from pantry.sources.versions import read_latest, replace_table
from pantry.sources.workdir import new_output_dir

REPORTS = {
    "nearest_supplier": places.nearest_supplier,
    "recipe_recommendation": preferences.recipe_recommendation,
    "affected_customer_distances_dedup": places.affected_customer_distances_dedup,
    "daily_session_report": activity.daily_session_report,
    "session_kpi_summary": activity.session_kpi_summary,
    "urgent_order_report": orders.urgent_order_report,
}


def refresh_reports(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every report as a table under ``folder``; return the rows each table now holds.

    A rerun replaces the rows.  If it fails, each table keeps its old rows or already
    has its new ones (see :mod:`pantry.sources.versions`).  Without ``folder``, a fresh
    one under the shared work folder is used.
    """
    folder = folder or new_output_dir(spark, "reports")
    for name, report in REPORTS.items():
        replace_table(report(spark, data_dir), f"{folder}/{name}")
    return functools.reduce(DataFrame.union, [
        read_latest(spark, f"{folder}/{name}").agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("report"), "row_count") for name in REPORTS])


REFRESH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})" for name, sql in {
        "nearest_supplier": NEAREST_SUPPLIER_SQL,
        "recipe_recommendation": RECIPE_RECOMMENDATION_SQL,
        "affected_customer_distances_dedup": AFFECTED_CUSTOMER_DISTANCES_DEDUP_SQL,
        "urgent_order_report": URGENT_ORDER_REPORT_SQL,
    }.items())
