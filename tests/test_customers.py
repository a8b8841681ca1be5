import os

import pytest

from pantry.jobs import customers as jobs
from pantry.operators.components import connected
from pantry.plans import accounts, recall
from pantry.sources.versions import complete_versions, read_latest, replace_table
from tests.oracle import check_against_sql

CASES = [
    (jobs.link_duplicate_accounts, accounts.LINK_DUPLICATE_ACCOUNTS_SQL),
    (jobs.recalled_ingredient_orders, recall.RECALLED_INGREDIENT_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data = os.path.join(data_root, folder)
    check_against_sql(job(spark, data), sql, data)


def test_long_chains_form_one_group(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1002), (1001, 1002), (5000, 5000)]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(301)}, **{i: 1000 for i in (1000, 1001, 1002)}}


def test_unfinished_version_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    # Made up: a folder as a write that failed half-way would leave it.
    (tmp_path / "table" / "00000002-half").mkdir()
    assert read_latest(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert read_latest(spark, path).count() == 5 and len(complete_versions(spark, path)) == 2
