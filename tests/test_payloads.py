"""Reports and ingest read event payloads alike."""

import pytest
from pyspark.sql import functions as F

from pantry.operators.events import extract_event_fields

# Payloads made up for the test: (details, event, recipe_id, reason).
CASES = [
    ('{"event":"view_recipe","recipe_id":"7"}', "view_recipe", "7", None),
    ('{"recipe_id":7,"event":"view_recipe"}', "view_recipe", "7", None),
    ('{"event":"view_recipe","recipe_id":1.50}', "view_recipe", "1.50", None),
    ('{"event":"view_recipe","recipe_id":1e3}', "view_recipe", "1e3", None),
    ('{"event":"a","recipe_id":-0}', "a", "-0", None),
    ('{"event":"a","recipe_id":"1.50"}', "a", "1.50", None),
    ('{"x":{"recipe_id":2.50},"recipe_id":1.5,"event":"a"}', "a", "1.5", None),
    ('{"event":"a","recipe_id":1.50,"recipe_id":2.50}', "a", "2.50", None),
    ('{"event":"a"}]', None, None, "malformed_json"),
    ('{"event":"a"}] trailing', None, None, "malformed_json"),
    ('{"event":"a"}] {}', None, None, "malformed_json"),
    ('{"event":"a","n":NaN}', None, None, "malformed_json"),
    ('{"event":"a"},', None, None, "malformed_json"),
    ('[{"event":"a"}]', None, None, "malformed_json"),
    ('{"event":"search","q":{"a":1,"a":2}}', "search", None, None),
    ('{"event":"search","n":1,"n":2}', "search", None, None),
    ('{"event":"search"} trailing', None, None, "malformed_json"),
    ('{"event":"a"} {"event":"b"}', None, None, "malformed_json"),
    ('{"event":"a"},{"event":"b"}', None, None, "malformed_json"),
    ("{'event':'a'}", None, None, "malformed_json"),
    ('{"event":"a"}}', None, None, "malformed_json"),
    ('{"event":"a"', None, None, "malformed_json"),
    ('"text"', None, None, "malformed_json"),
    ('{"Event":"a"}', None, None, "missing_event"),
    ("", None, None, "empty_details"),
    (None, None, None, "null_details"),
]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "event_id bigint, event_details string").select(
        "event_id", F.lit("s").alias("session_id"), F.lit(1).cast("long").alias("user_id"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("event_timestamp"), "event_details")


def test_payload_fields(payloads):
    got = {r.event_id: (r.event_name, r.recipe_id) for r in extract_event_fields(payloads).collect()}
    assert got == {i: c[1:3] for i, c in enumerate(CASES)}
