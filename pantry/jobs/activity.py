"""Web-session reports bound to a folder of Parquet tables: ``f(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.plans import activity as plan
from pantry.plans import arrivals, visitors
from pantry.plans import search, visits
from pantry.sources.tables import Tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).website_activity


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (event_id, session_id, event_timestamp, event_name, recipe_id)."""
    return plan.dedupe_events(_log(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, event count and length of every session over all time."""
    return plan.session_durations(_log(spark, data_dir))


def daily_session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each session on each calendar day it touches."""
    return plan.daily_session_durations(_log(spark, data_dir))


def daily_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day and their mean length (the NULL day included)."""
    return plan.daily_session_stats(_log(spark, data_dir))


def most_viewed_recipe_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed recipe per day; ties to the smallest id text."""
    return plan.most_viewed_recipe_per_day(_log(spark, data_dir))


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sessions, mean length, most viewed recipe, mean searches."""
    return plan.daily_session_report(_log(spark, data_dir))


def daily_session_report_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session report with each search counted once per recipe-viewing session."""
    return plan.daily_session_report(_log(spark, data_dir), count_once=True)


def session_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per recipe-viewing session (multiplied by its views by default)."""
    return plan.session_search_counts(_log(spark, data_dir))


def session_search_counts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per recipe-viewing session, each search counted once."""
    return plan.session_search_counts(_log(spark, data_dir), count_once=True)


def session_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four all-time measures as (result_name, result_value) text rows."""
    return plan.session_kpi_summary(_log(spark, data_dir))


def session_kpi_summary_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four all-time measures, searches counted once per recipe-viewing session."""
    return plan.session_kpi_summary(_log(spark, data_dir), count_once=True)


def searches_before_first_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipe-reaching session: first view time and searches before it."""
    return plan.searches_before_first_view(_log(spark, data_dir))


def most_viewed_recipe_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most viewed recipe over all time (no row when none)."""
    return plan.most_viewed_recipe_overall(_log(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and event name: events, distinct sessions, distinct users."""
    return plan.daily_event_counts(_log(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signed-in user: sessions, events, active days, first/last, views, searches."""
    return plan.user_activity_summary(_log(spark, data_dir))


def sessions_spanning_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose events fall on two or more calendar days."""
    return plan.sessions_spanning_days(_log(spark, data_dir))


def recipe_view_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipe id: views, viewing sessions and users, and the catalogue name."""
    t = Tables(spark, data_dir)
    return plan.recipe_view_leaderboard(t.website_activity, t.recipe)


def daily_recipe_views_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and cleaned tag: views of recipes carrying it, and such recipes."""
    t = Tables(spark, data_dir)
    return plan.daily_recipe_views_by_tag(t.website_activity, t.recipe)


def daily_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: labelled sessions, and how many of them reached each step."""
    return plan.daily_session_funnel(_log(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: labelled sessions reaching search, view, cart and checkout in order."""
    return plan.ordered_session_funnel(_log(spark, data_dir))


def late_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long its events took to arrive: when the day's figures are complete."""
    tables = Tables(spark, data_dir)
    return arrivals.late_event_lag(tables.website_activity, tables.event_arrivals)


def search_term_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: searches, sessions, and how many led to a recipe view."""
    return visitors.search_term_outcomes(_log(spark, data_dir))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week in which users first came: how many were active in each later week."""
    return visitors.weekly_user_retention(_log(spark, data_dir))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the most sessions open at one moment, and when."""
    return visits.peak_open_sessions(Tables(spark, data_dir).website_activity)


def recipes_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of recipes viewed in the same sessions, and how much more often than by chance."""
    return visits.recipes_viewed_together(Tables(spark, data_dir).website_activity)


def checkout_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which events lead to checkout, and the share of checkouts lost without each."""
    return visits.checkout_step_effects(Tables(spark, data_dir).website_activity)


def search_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best recipes for every term that visitors searched."""
    t = Tables(spark, data_dir)
    return search.search_recipes(t.website_activity, t.recipe)
