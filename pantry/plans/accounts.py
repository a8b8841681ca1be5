"""Accounts that belong to one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.text import normalize_place
from pantry.operators.components import connected, links_of_shared_keys
from pantry.plans.places import VALIDATE_CUSTOMER_ADDRESSES_SQL, validate_addresses


def link_duplicate_accounts(customers: DataFrame, addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Per customer: the lowest customer id of their group, and the group's size.

    Accounts are linked by the same email, or by the same first name, last name and
    valid place, ignoring case and outer spaces; links carry over.  Missing and empty
    values link nothing.
    """
    names = customers.select("customer_id", *[F.nullif(normalize_place(c), F.lit("")).alias(c)
                                              for c in ("first_name", "last_name", "email")])
    places = (validate_addresses(addresses, cities).where("is_valid AND city_norm <> '' AND state_norm <> ''")
              .select("customer_id", "city_norm", "state_norm").distinct())
    by_email = names.where("email IS NOT NULL").select(F.col("customer_id").alias("id"), F.array("email").alias("key"))
    by_name = (names.where("first_name IS NOT NULL AND last_name IS NOT NULL").join(places, "customer_id")
               .select("customer_id", F.array("first_name", "last_name", "city_norm", "state_norm")))
    roots = connected(links_of_shared_keys(by_email.union(by_name)))
    grouped = customers.select("customer_id").join(roots, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select(
        "customer_id", "group_id", "accounts")


LINK_DUPLICATE_ACCOUNTS_SQL = f"""
WITH RECURSIVE keys AS (
  SELECT customer_id, [upper(trim(email))] AS key FROM customer_data WHERE trim(email) <> ''
  UNION
  SELECT customer_id, [upper(trim(first_name)), upper(trim(last_name)), city_norm, state_norm]
  FROM customer_data JOIN ({VALIDATE_CUSTOMER_ADDRESSES_SQL}) USING (customer_id)
  WHERE is_valid AND trim(first_name) <> '' AND trim(last_name) <> ''
), links AS (
  SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM keys x JOIN keys y USING (key)
), reached AS (
  SELECT customer_id AS a, customer_id AS b FROM customer_data
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS accounts FROM reached GROUP BY a
"""
