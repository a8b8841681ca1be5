"""Location reports bound to a folder of Parquet tables: ``f(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pantry.plans import places as plan
from pantry.plans import sites, spelling
from pantry.sources.tables import Tables
from pantry.sources.workdir import new_output_dir


def duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized (city, state) names listed more than once, with their spread."""
    return plan.duplicate_places(Tables(spark, data_dir).us_cities)


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location per customer with a known place: the lowest-latitude match."""
    t = Tables(spark, data_dir)
    return plan.geocode_addresses(t.customer_address, t.us_cities)


def valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one address naming a known place."""
    t = Tables(spark, data_dir)
    return plan.valid_customers(t.customer_data, t.customer_address, t.us_cities)


def supplier_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier at every raw gazetteer row of its city and state."""
    t = Tables(spark, data_dir)
    return plan.supplier_locations(t.supplier_info, t.us_cities)


def unlocated_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers whose place is not in the raw gazetteer; they never compete."""
    t = Tables(spark, data_dir)
    return plan.unlocated_suppliers(t.supplier_info, t.us_cities)


def nearest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest supplier per valid customer, ordered by last and first name."""
    t = Tables(spark, data_dir)
    return plan.nearest_supplier(t.us_cities, t.customer_address, t.customer_data, t.supplier_info)


def nearest_supplier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers the nearest-supplier report returns."""
    t = Tables(spark, data_dir)
    return plan.nearest_supplier_count(t.us_cities, t.customer_address, t.customer_data, t.supplier_info)


def supplier_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: customers it is nearest for, mean and largest miles."""
    t = Tables(spark, data_dir)
    return plan.supplier_service_areas(
        plan.nearest_supplier_all(t.us_cities, t.customer_address, t.customer_data, t.supplier_info))


def store_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole miles from each geocoded customer to each store."""
    t = Tables(spark, data_dir)
    return plan.store_distances(t.customer_address, t.us_cities)


def affected_area_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows (repeats kept) inside the affected towns, as stored."""
    return plan.affected_area_addresses(Tables(spark, data_dir).customer_address)


def affected_customer_distances_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The affected-customer report, one row per customer, ordered by name."""
    t = Tables(spark, data_dir)
    return plan.affected_customer_distances_dedup(t.us_cities, t.customer_address, t.customer_data,
                                                  t.customer_survey)


def affected_customer_nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the two stores is nearer to each affected customer, and how far."""
    t = Tables(spark, data_dir)
    return plan.affected_customer_nearest_store(t.us_cities, t.customer_address, t.customer_data,
                                                t.customer_survey)


def active_preference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active survey rows per customer, repeats and unknown tags included."""
    return plan.active_preference_counts(Tables(spark, data_dir).customer_survey)


def validate_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every address, write the valid and the quarantined ones, return both."""
    t = Tables(spark, data_dir)
    out = new_output_dir(spark, "validate_customer_addresses")
    valid, bad = os.path.join(out, "valid"), os.path.join(out, "quarantine")
    plan.publish_address_checks(plan.validate_addresses(t.customer_address, t.us_cities), valid, bad)
    read = spark.read.schema(plan.ADDRESS_CHECK_SCHEMA)
    return read.parquet(valid).unionByName(read.parquet(bad))


def supplier_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of the customer's location: how well the nearest suppliers cover it."""
    t = Tables(spark, data_dir)
    return plan.supplier_coverage_by_state(t.us_cities, t.customer_address, t.customer_data, t.supplier_info)


def affected_customer_distances_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The affected-customer report with its row multiplication kept as a count."""
    t = Tables(spark, data_dir)
    return plan.affected_customer_distances_weighted(t.us_cities, t.customer_address, t.customer_data,
                                                     t.customer_survey)


def plan_supplier_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where new supplier sites would shorten customers' distances most."""
    t = Tables(spark, data_dir)
    return sites.plan_supplier_sites(t.us_cities, t.customer_address, t.customer_data, t.supplier_info)


def suggest_known_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known place probably meant by every unknown one in the addresses."""
    t = Tables(spark, data_dir)
    return spelling.suggest_known_places(t.customer_address, t.us_cities)
