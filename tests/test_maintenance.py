import os

import pytest
from pantry.plans import locations
from pantry.sources.tables import Tables
from tests.oracle import assert_same_rows


def test_location_merge_is_idempotent_and_order_free(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    parts = t.customer_address.randomSplit([1.0, 1.0, 1.0], seed=3)
    once = locations.merge_batches(spark, parts, t.us_cities, str(tmp_path / "a"))
    replayed = locations.merge_batches(spark, [parts[2], parts[0], parts[0], parts[1], parts[2]],
                                       t.us_cities, str(tmp_path / "b"))
    assert_same_rows(once.collect(), replayed.collect())


def test_location_merge_keeps_what_earlier_calls_merged(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    parts = t.customer_address.randomSplit([1.0, 1.0], seed=5)
    whole = locations.merge_batches(spark, [t.customer_address], t.us_cities, str(tmp_path / "a")).collect()
    table = str(tmp_path / "b")
    locations.merge_batches(spark, parts[:1], t.us_cities, table)
    assert_same_rows(locations.merge_batches(spark, parts[1:], t.us_cities, table).collect(), whole)
    stored = spark.read.parquet(table).count()
    assert_same_rows(locations.merge_batches(spark, parts, t.us_cities, table).collect(), whole)
    assert spark.read.parquet(table).count() == stored
