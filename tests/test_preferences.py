import os

import pytest

from pantry.jobs import preferences as jobs
from pantry.plans import preferences as plan
from tests.oracle import check_against_sql

CASES = [
    (jobs.customer_top_preferences, plan.CUSTOMER_TOP_PREFERENCES_SQL, False),
    (jobs.recipe_tag_index, plan.RECIPE_TAG_INDEX_SQL, False),
    (jobs.recipe_ingredient_index, plan.RECIPE_INGREDIENT_INDEX_SQL, False),
    (jobs.recipe_for_tag, plan.RECIPE_FOR_TAG_SQL, False),
    (jobs.recipe_recommendation, plan.RECIPE_RECOMMENDATION_SQL, True),
    (jobs.recipe_recommendation_clean_rank, plan.RECIPE_RECOMMENDATION_CLEAN_RANK_SQL, False),
    (jobs.tag_popularity, plan.TAG_POPULARITY_SQL, False),
    (jobs.dangling_survey_tags, plan.DANGLING_SURVEY_TAGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql, ordered):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match(spark, data_root, job, sql, ordered):
    odd = os.path.join(data_root, "odd")
    check_against_sql(job(spark, odd), sql, odd, ordered=ordered)


def test_raw_rank_puts_quoted_and_spaced_tags_first(spark):
    # Survey rows and tags made up for the test.
    survey = spark.createDataFrame([(1, 1, True), (1, 2, True), (1, 3, True), (1, 3, True), (1, 4, None)],
                                   "customer_id long, tag_id long, is_active boolean")
    tags = spark.createDataFrame([(1, "apple"), (2, ' "zesty"'), (3, '"mild" '), (4, "aaa")],
                                 "tag_id long, tag_property string")
    row = plan.top_preferences(survey, tags).collect()[0]
    assert (row.food_preference1, row.food_preference2, row.food_preference3) == ("zesty", "mild", "mild")
    row = plan.top_preferences(survey, tags, rank_on_clean=True).collect()[0]
    assert (row.food_preference1, row.food_preference2, row.food_preference3) == ("apple", "mild", "mild")
