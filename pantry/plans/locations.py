"""A per-customer location table maintained by merging address batches.

Address rows arrive in batches.  The table keeps, per customer, the best
gazetteer match seen so far -- lowest latitude, then longitude (NULLs last),
then the normalized city and state -- which is an associative, idempotent
choice: merging batches in any order, at any time, or the same batch twice,
gives the same table as geocoding every address at once.

A merge appends only the locations that beat what the table holds for their
customer, and a reader takes the best row per customer.  Nothing written is
replaced, so a failed merge is simply run again, and a batch costs writes in
proportion to the customers it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators.ranking import first_per_group
from pantry.plans.places import address_matches
from pantry.sources.store import path_exists

LOCATION_SCHEMA = "customer_id BIGINT, city_norm STRING, state_norm STRING, lat DOUBLE, long DOUBLE"
LOCATION_COLUMNS = ["customer_id", "city_norm", "state_norm", "lat", "long"]
_PREFERENCE = ["lat", "long", "city_norm", "state_norm"]


def _best(df: DataFrame) -> DataFrame:
    return first_per_group(df, "customer_id", [F.col(c).asc_nulls_last() for c in _PREFERENCE]).select(
        *LOCATION_COLUMNS)


def _rank(df: DataFrame) -> Column:
    """A value that sorts locations from best to worst, NULLs last."""
    return F.struct(*[x for c in _PREFERENCE for x in (df[c].isNull(), df[c])])


def read_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's current state: one row per customer."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], LOCATION_SCHEMA)
    return _best(spark.read.schema(LOCATION_SCHEMA).parquet(table_dir))


def merge_batch(batch: DataFrame, cities: DataFrame, table_dir: str) -> None:
    """Merge one batch of address rows into the table at ``table_dir``."""
    incoming = _best(address_matches(batch, cities).select(*LOCATION_COLUMNS))
    held = read_locations(batch.sparkSession, table_dir)
    held = held.select(F.col("customer_id").alias("held_id"), _rank(held).alias("held_rank"))
    better = (incoming.join(held, F.col("customer_id") == F.col("held_id"), "left")
              .where(F.col("held_id").isNull() | (_rank(incoming) < F.col("held_rank"))))
    better.select(*LOCATION_COLUMNS).write.mode("append").parquet(table_dir)


def merge_batches(spark: SparkSession, batches: list[DataFrame], cities: DataFrame, table_dir: str) -> DataFrame:
    """Merge batches one by one into the table at ``table_dir``; return its state."""
    for batch in batches:
        merge_batch(batch, cities, table_dir)
    return read_locations(spark, table_dir)
