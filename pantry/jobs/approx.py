"""Approximate daily measures bound to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.plans import approx as plan
from pantry.sources.tables import Tables
from pantry.sources.workdir import new_output_dir


def approx_daily_unique_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per calendar day (HyperLogLog, 1% deviation)."""
    return plan.approx_daily_unique(Tables(spark, data_dir).website_activity, "session_id", "approx_sessions")


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct signed-in users per calendar day (HyperLogLog, 1% deviation)."""
    return plan.approx_daily_unique(Tables(spark, data_dir).website_activity, "user_id", "approx_users")


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: session count, and approximate median, p90 and p99 length."""
    return plan.approx_session_length_quantiles(Tables(spark, data_dir).website_activity)


def approx_top_recipes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten heavy-hitter recipes per day with estimated view counts."""
    return plan.approx_top_recipes_per_day(Tables(spark, data_dir).website_activity)


def approx_trailing_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users of the last 7 and 28 days, per day.  The daily summaries
    are stored and answer any other range of days too (``plans.approx.distinct_users``)."""
    folder = new_output_dir(spark, "daily_users")
    plan.summarise_daily_users(Tables(spark, data_dir).website_activity).write.parquet(folder)
    return plan.approx_trailing_active_users(spark.read.parquet(folder))
