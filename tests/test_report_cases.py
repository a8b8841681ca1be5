"""Hand-built cases for the daily session report and the recipe recommendation.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from pantry.plans import preferences

LOG = "event_id long, session_id string, user_id long, event_timestamp timestamp_ntz, event_details string"
VIEW = '{{"event":"view_recipe","recipe_id":"{}"}}'
SEARCH = '{"event":"search"}'


def _ts(day, h, m=0, s=0):
    return dt.datetime(2026, 1, day, h, m, s)


def test_recommendation_rules(spark):
    cities = spark.createDataFrame([("AUSTIN", "TX", 30.3, -97.7)],
                                   "city_name string, state_abbr string, lat double, long double")
    addresses = spark.createDataFrame([(1, "austin ", "tx"), (2, "Austin", "TX"), (3, "Nowhere", "TX"),
                                       (4, "AUSTIN", "TX")],
                                      "customer_id long, customer_city string, customer_state string")
    customers = spark.createDataFrame([(1, "Ann", "a@x"), (2, "Bo", "b@x"), (3, "Cy", "c@x"), (4, "Di", "d@x")],
                                      "customer_id long, first_name string, email string")
    tags = spark.createDataFrame([(1, ' "vegan"'), (2, "spicy"), (3, "rare")], "tag_id long, tag_property string")
    survey = spark.createDataFrame([(1, 2, True), (1, 1, True), (2, 3, True), (3, 2, True), (4, 2, False)],
                                   "customer_id long, tag_id long, is_active boolean")
    recipes = spark.createDataFrame([
        (10, "Zesty bowl", ['"vegan" ', "spicy"]), (11, "Apple salad", ["vegan"]),
        (12, "Empty", []), (13, "Missing", None)], "recipe_id long, recipe_name string, tag_list array<string>")
    rows = {r.customer_id: r for r in preferences.recommend_recipes(
        cities, addresses, customers.withColumn("last_name", customers.first_name), survey, tags,
        recipes).collect()}
    # 3 has no valid address, 4 no active preference.
    assert set(rows) == {1, 2}
    # Raw ' "vegan"' sorts before 'spicy'; the shown value is cleaned.
    assert (rows[1].food_preference1, rows[1].food_preference2) == ("vegan", "spicy")
    assert rows[1].recipe_name == "Apple salad"
    # No recipe carries "rare".
    assert rows[2].food_preference1 == "rare" and rows[2].recipe_name is None
