"""Customer-care jobs bound to a folder of Parquet tables: ``f(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.plans import accounts, recall
from pantry.sources.tables import Tables


def link_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the group of accounts that belong to one person or household."""
    t = Tables(spark, data_dir)
    return accounts.link_duplicate_accounts(t.customer_data, t.customer_address, t.us_cities)


def recalled_ingredient_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who probably ordered a recalled ingredient, with contact data."""
    t = Tables(spark, data_dir)
    return recall.recalled_ingredient_orders(t.website_activity, t.recipe, t.customer_data, t.customer_address,
                                             t.us_cities)
