"""Food preferences from the survey, recipe tag indexes and recipe recommendation.

Survey rows point at tags in ``recipe_tags``; recipes carry raw tag text in
``tag_list``.  Both sides are compared on cleaned text: every double quote
removed, then outer spaces trimmed, case kept.

Plan notes:

* The tag catalogue is tiny and is broadcast into the survey join from its
  measured size.
* The three preference ranks are a ``row_number`` + filter (a partial
  ``WindowGroupLimit``) followed by one conditional aggregate.
* One recipe per tag is chosen by aggregating the exploded tag index per tag
  *before* joining customers to it, so popular tags never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.text import clean_tag
from pantry.operators.ranking import top_n_per_group
from pantry.operators.reshape import explode_with_position, pivot_ranks
from pantry.plans.places import active_preference_counts, address_matches

N_PREFERENCES = 3


def active_preferences(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Active survey rows joined to their tag; repeats stay, unknown tags drop."""
    return (survey.where(F.col("is_active")).select("customer_id", "tag_id")
                  .join(tags.select("tag_id", "tag_property"), "tag_id", "inner"))


def top_preferences(survey: DataFrame, tags: DataFrame, rank_on_clean: bool = False,
                    n: int = N_PREFERENCES) -> DataFrame:
    """Each customer's first n active preferences side by side.

    Ranked on the raw tag text (a leading space or quote sorts first) or, with
    ``rank_on_clean``, on the cleaned text with the tag id breaking ties.
    Shown values are cleaned; missing ranks are NULL.
    """
    prefs = active_preferences(survey, tags).withColumn("tag", clean_tag("tag_property"))
    key = F.col("tag") if rank_on_clean else F.col("tag_property")
    ranked = top_n_per_group(prefs, "customer_id", [key.asc(), F.col("tag_id").asc()], n,
                             rank_col="pref_rank")
    return pivot_ranks(ranked, "customer_id", "pref_rank", {"food_preference{n}": "tag"}, n)


def recipe_tag_index(recipes: DataFrame) -> DataFrame:
    """One row per tag_list element: position, raw and cleaned tag."""
    flat = explode_with_position(recipes, "tag_list", ["recipe_id", "recipe_name"], value_name="tag_raw")
    return flat.select("recipe_id", "position", "recipe_name", "tag_raw", clean_tag("tag_raw").alias("tag"))


def recipe_ingredient_index(recipes: DataFrame) -> DataFrame:
    """One row per ingredients element: position, raw and cleaned ingredient."""
    flat = explode_with_position(recipes, "ingredients", ["recipe_id"], value_name="ingredient_raw")
    return flat.select("recipe_id", "position", "ingredient_raw",
                       clean_tag("ingredient_raw").alias("ingredient"))


def recipe_for_tag(recipes: DataFrame) -> DataFrame:
    """Per cleaned tag: the smallest recipe name carrying it and how many recipes do."""
    idx = recipe_tag_index(recipes).where(F.col("tag").isNotNull())
    return idx.groupBy("tag").agg(F.min("recipe_name").alias("recipe_name"),
                                  F.count_distinct("recipe_id").alias("recipes"))


def recommend_recipes(cities: DataFrame, addresses: DataFrame, customers: DataFrame,
                      survey: DataFrame, tags: DataFrame, recipes: DataFrame,
                      rank_on_clean: bool = False) -> DataFrame:
    """Valid customers' first three preferences and one recipe for the first.

    Customers without an active known preference are absent; the recipe is
    NULL when no recipe carries the first preference.  Ordered by email.
    """
    valid = customers.join(address_matches(addresses, cities).select("customer_id"),
                           "customer_id", "left_semi").select("customer_id", "first_name", "email")
    prefs = top_preferences(survey, tags, rank_on_clean)
    picks = recipe_for_tag(recipes).select(F.col("tag").alias("food_preference1"), "recipe_name")
    return (valid.join(prefs, "customer_id", "inner")
                 .join(picks, "food_preference1", "left")
                 .select("customer_id", "first_name", "email", "food_preference1",
                         "food_preference2", "food_preference3", "recipe_name")
                 .orderBy(F.col("email").asc_nulls_last(), "customer_id"))


def tag_popularity(survey: DataFrame, tags: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per cleaned tag: customers preferring it, preference rows, recipes carrying it."""
    prefs = (active_preferences(survey, tags).groupBy(clean_tag("tag_property").alias("tag"))
             .agg(F.count_distinct("customer_id").alias("active_customers"),
                  F.count(F.lit(1)).alias("active_rows")))
    carried = (recipe_tag_index(recipes).where(F.col("tag").isNotNull())
               .groupBy("tag").agg(F.count_distinct("recipe_id").alias("recipes")))
    return (prefs.join(carried, "tag", "full")
                 .select("tag", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
                         F.coalesce("active_rows", F.lit(0)).alias("active_rows"),
                         F.coalesce("recipes", F.lit(0)).alias("recipes")))


def dangling_survey_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Survey tag ids missing from the catalogue, with row and customer counts."""
    return (survey.join(tags.select("tag_id"), "tag_id", "left_anti")
                  .groupBy("tag_id").agg(F.count(F.lit(1)).alias("survey_rows"),
                                         F.count_distinct("customer_id").alias("customers")))


__all__ = ["active_preference_counts", "active_preferences", "top_preferences", "recipe_tag_index",
           "recipe_ingredient_index", "recipe_for_tag", "recommend_recipes", "tag_popularity",
           "dangling_survey_tags"]


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the preference reports.
# ---------------------------------------------------------------------------

def _clean_sql(expr: str) -> str:
    return f"trim(replace({expr}, '\"', ''), ' ')"


def _prefs_cte(order: str) -> str:
    return f"""
prefs AS (
  SELECT s.customer_id, t.tag_id, t.tag_property, {_clean_sql('t.tag_property')} AS tag
  FROM customer_survey s JOIN recipe_tags t ON t.tag_id = s.tag_id WHERE s.is_active
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {order}, tag_id) AS rn FROM prefs
),
top3 AS (
  SELECT customer_id,
         max(CASE WHEN rn = 1 THEN tag END) AS food_preference1,
         max(CASE WHEN rn = 2 THEN tag END) AS food_preference2,
         max(CASE WHEN rn = 3 THEN tag END) AS food_preference3
  FROM ranked WHERE rn <= 3 GROUP BY customer_id
)"""


_TAG_INDEX_CTE = f"""
tag_index AS (
  SELECT recipe_id, recipe_name, CAST(pos AS INTEGER) AS position, tag_list[pos] AS tag_raw,
         {_clean_sql('tag_list[pos]')} AS tag
  FROM (SELECT recipe_id, recipe_name, tag_list,
               unnest(generate_series(1, len(tag_list))) AS pos
        FROM recipe WHERE tag_list IS NOT NULL AND len(tag_list) > 0)
)"""

CUSTOMER_TOP_PREFERENCES_SQL = f"""
WITH {_prefs_cte('tag_property')}
SELECT CAST(customer_id AS BIGINT) AS customer_id, food_preference1, food_preference2, food_preference3
FROM top3
"""

RECIPE_TAG_INDEX_SQL = f"""
WITH {_TAG_INDEX_CTE}
SELECT CAST(recipe_id AS BIGINT) AS recipe_id, position, recipe_name, tag_raw, tag FROM tag_index
"""

RECIPE_INGREDIENT_INDEX_SQL = f"""
SELECT CAST(recipe_id AS BIGINT) AS recipe_id, CAST(pos AS INTEGER) AS position,
       ingredients[pos] AS ingredient_raw, {_clean_sql('ingredients[pos]')} AS ingredient
FROM (SELECT recipe_id, ingredients, unnest(generate_series(1, len(ingredients))) AS pos
      FROM recipe WHERE ingredients IS NOT NULL AND len(ingredients) > 0)
"""

RECIPE_FOR_TAG_SQL = f"""
WITH {_TAG_INDEX_CTE}
SELECT tag, min(recipe_name) AS recipe_name, CAST(count(DISTINCT recipe_id) AS BIGINT) AS recipes
FROM tag_index WHERE tag IS NOT NULL GROUP BY tag
"""


def _recommendation_sql(order: str) -> str:
    return f"""
WITH {_prefs_cte(order)}, {_TAG_INDEX_CTE},
valid AS (
  SELECT * FROM customer_data WHERE customer_id IN (
    SELECT a.customer_id FROM customer_address a JOIN us_cities c
      ON upper(trim(c.city_name, ' ')) = upper(trim(a.customer_city, ' '))
     AND upper(trim(c.state_abbr, ' ')) = upper(trim(a.customer_state, ' ')))
),
picks AS (SELECT tag, min(recipe_name) AS recipe_name FROM tag_index WHERE tag IS NOT NULL GROUP BY tag)
SELECT CAST(v.customer_id AS BIGINT) AS customer_id, v.first_name, v.email,
       p.food_preference1, p.food_preference2, p.food_preference3, k.recipe_name
FROM valid v JOIN top3 p ON p.customer_id = v.customer_id
LEFT JOIN picks k ON k.tag = p.food_preference1
ORDER BY v.email NULLS LAST, v.customer_id
"""


RECIPE_RECOMMENDATION_SQL = _recommendation_sql("tag_property")
RECIPE_RECOMMENDATION_CLEAN_RANK_SQL = _recommendation_sql("tag")

TAG_POPULARITY_SQL = f"""
WITH {_prefs_cte('tag_property')}, {_TAG_INDEX_CTE},
p AS (SELECT tag, count(DISTINCT customer_id) AS c, count(*) AS r FROM prefs GROUP BY tag),
q AS (SELECT tag, count(DISTINCT recipe_id) AS n FROM tag_index WHERE tag IS NOT NULL GROUP BY tag)
SELECT coalesce(p.tag, q.tag) AS tag, CAST(coalesce(p.c, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(p.r, 0) AS BIGINT) AS active_rows, CAST(coalesce(q.n, 0) AS BIGINT) AS recipes
FROM p FULL OUTER JOIN q ON p.tag = q.tag
"""

DANGLING_SURVEY_TAGS_SQL = """
SELECT CAST(tag_id AS BIGINT) AS tag_id, CAST(count(*) AS BIGINT) AS survey_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM customer_survey WHERE tag_id NOT IN (SELECT tag_id FROM recipe_tags)
GROUP BY tag_id
"""
