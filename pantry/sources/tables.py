"""Readers for the input tables, with declared schemas.

Declaring the schema skips footer-based inference (costly over many files) and
pins the types the reports depend on, e.g. ``timestamp_ntz`` event times.
Parquet column pruning and filter pushdown still apply: only the columns a
report selects are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Schemas of the tables the reports read, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "us_cities": "city_name STRING, state_abbr STRING, lat DOUBLE, long DOUBLE, "
                 "geo_location STRUCT<long: DOUBLE, lat: DOUBLE>",
    "customer_data": "customer_id BIGINT, first_name STRING, last_name STRING, email STRING",
    "customer_address": "customer_id BIGINT, customer_city STRING, customer_state STRING",
    "supplier_info": "supplier_id BIGINT, supplier_name STRING, supplier_city STRING, "
                     "supplier_state STRING",
    "customer_survey": "customer_id BIGINT, tag_id BIGINT, is_active BOOLEAN",
    "recipe_tags": "tag_id BIGINT, tag_property STRING",
    "recipe": "recipe_id BIGINT, recipe_name STRING, ingredients ARRAY<STRING>, "
              "tag_list ARRAY<STRING>",
    "website_activity": "event_id BIGINT, session_id STRING, user_id BIGINT, "
                        "event_timestamp TIMESTAMP_NTZ, event_details STRING",
    "event_arrivals": "event_id BIGINT, arrived_at TIMESTAMP_NTZ",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
                "c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
              "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
                "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
                "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).orders`` reads ``orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self._spark, self._dir, name)
