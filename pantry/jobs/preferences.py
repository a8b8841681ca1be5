"""Preference and recipe reports bound to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.plans import preferences as plan
from pantry.plans import recommend
from pantry.sources.tables import Tables
from pantry.sources.workdir import new_output_dir


def customer_top_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first three active preferences side by side, ranked on raw tag text."""
    t = Tables(spark, data_dir)
    return plan.top_preferences(t.customer_survey, t.recipe_tags)


def recipe_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag_list element: position, raw and cleaned tag."""
    return plan.recipe_tag_index(Tables(spark, data_dir).recipe)


def recipe_ingredient_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ingredients element: position, raw and cleaned ingredient."""
    return plan.recipe_ingredient_index(Tables(spark, data_dir).recipe)


def recipe_for_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned tag: the smallest recipe name carrying it and how many recipes do."""
    return plan.recipe_for_tag(Tables(spark, data_dir).recipe)


def recipe_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid customers' first three preferences and one recipe for the first."""
    t = Tables(spark, data_dir)
    return plan.recommend_recipes(t.us_cities, t.customer_address, t.customer_data, t.customer_survey,
                                  t.recipe_tags, t.recipe)


def recipe_recommendation_clean_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe recommendation with preferences ranked on cleaned tag text."""
    t = Tables(spark, data_dir)
    return plan.recommend_recipes(t.us_cities, t.customer_address, t.customer_data, t.customer_survey,
                                  t.recipe_tags, t.recipe, rank_on_clean=True)


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned tag: customers preferring it, preference rows, recipes carrying it."""
    t = Tables(spark, data_dir)
    return plan.tag_popularity(t.customer_survey, t.recipe_tags, t.recipe)


def dangling_survey_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey tag ids missing from the catalogue, with row and customer counts."""
    t = Tables(spark, data_dir)
    return plan.dangling_survey_tags(t.customer_survey, t.recipe_tags)


def _discovered(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Recipes that users discovered, stored once for all that is computed from them."""
    t = Tables(spark, data_dir)
    recommend.discovered_recipes(t.website_activity, t.recipe).write.parquet(f"{folder}/discovered")
    return spark.read.parquet(f"{folder}/discovered")


def recommend_recipes_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen recipes per user.  How well the model does on held-out views is stored beside them."""
    folder = new_output_dir(spark, "recipe_recommendations")
    discovered = _discovered(spark, data_dir, folder)
    recommend.held_out_hits(discovered).write.parquet(f"{folder}/held_out_hits")
    return recommend.recommend(discovered)


def recipe_recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out finds that the recommendations and the most viewed recipes would have hit."""
    return recommend.held_out_hits(_discovered(spark, data_dir, new_output_dir(spark, "recipe_recommendations")))
