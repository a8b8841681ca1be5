"""Ranked recipe search for the terms that visitors typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.events import extract_event_fields, is_search
from pantry.operators.ranking import top_n_per_group
from pantry.sources.workdir import shared_dir

RESULTS = 10
#: How soon further occurrences of a word stop counting, and how much long recipes are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Matches of a word of a search with a recipe that one task adds up.
MATCHES_PER_TASK = 500_000
#: Words of all searches that are sent to every task; more are joined by word.
SENT_WORDS = 1_000_000


def words(text: str | Column) -> Column:
    """Runs of letters, marks and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def searched_terms(activity: DataFrame) -> DataFrame:
    """Every term searched, in lower case with single spaces."""
    term = F.trim(F.regexp_replace(F.lower("query"), " +", " "))
    return (extract_event_fields(activity, ("query",)).where(is_search()).select(term.alias("term"))
            .where("term <> ''").distinct())


def postings(recipes: DataFrame) -> DataFrame:
    """Inverted index of the catalogue: word, recipe_id and the weight of the word in the recipe.

    Weights are BM25: rare words count more, repeats less and less, and both less in
    recipes with many words.
    """
    none = F.array().cast("array<string>")
    texts = F.concat(F.array("recipe_name"), F.coalesce("ingredients", none), F.coalesce("tag_list", none))
    held = recipes.select("recipe_id", F.flatten(F.transform(F.filter(texts, lambda t: t.isNotNull()), words)).alias("words"))
    size = held.agg(F.count("*").alias("recipes"), F.avg(F.size("words")).alias("mean_length")).first()
    counts = (held.select("recipe_id", F.size("words").alias("length"), F.explode("words").alias("word"))
              .groupBy("word", "recipe_id", "length").agg(F.count("*").alias("times")))
    rarity = counts.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", F.log(1 + (size.recipes - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    drag = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size.mean_length or 1.0))
    return counts.join(rarity, "word").select(
        "word", "recipe_id",
        (F.col("rarity") * F.col("times") * (SATURATION + 1) / (F.col("times") + drag)).alias("weight"))


def search_recipes(activity: DataFrame, recipes: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best recipes for every searched term, ties to the lower recipe_id.

    Terms with the same words share one search.  Terms that match nothing are absent.
    """
    shared_dir(activity.sparkSession)
    # Kept, as the joins below need the terms and the log should be read once.
    terms = searched_terms(activity).withColumn("asked", F.array_sort(F.array_distinct(words("term")))).checkpoint()
    asked = terms.select("asked").distinct().withColumn("word", F.explode("asked"))
    held = postings(recipes).checkpoint()
    # A few common words match most of the catalogue, so tasks are sized by their matches, not by
    # what they read.  All words of a recipe are in one task, which keeps its best recipes only.
    size = (asked.groupBy("word").agg(F.count("*").alias("searches"))
            .join(held.groupBy("word").agg(F.count("*").alias("held")), "word", "left")
            .agg(F.sum("searches").alias("words"), F.sum(F.col("searches") * F.col("held")).alias("matches")).first())
    tasks = max(activity.sparkSession.sparkContext.defaultParallelism, -(-(size.matches or 0) // MATCHES_PER_TASK))
    if (size.words or 0) <= SENT_WORDS:
        asked = F.broadcast(asked)
    scores = (held.repartition(tasks, "recipe_id").join(asked, "word").groupBy("asked", "recipe_id")
              .agg(F.round(F.sum("weight"), 6).alias("score")).where("score > 0"))
    best = top_n_per_group(scores, "asked", [F.desc("score"), F.col("recipe_id")], results, "rank")
    return (terms.join(best, "asked").join(recipes.select("recipe_id", "recipe_name"), "recipe_id")
            .select("term", "rank", "recipe_id", "recipe_name", "score"))


SEARCH_RECIPES_SQL = r"""
WITH terms AS (
  SELECT DISTINCT trim(regexp_replace(lower(details ->> '$.query'), ' +', ' ', 'g')) AS term
  FROM (SELECT CASE WHEN json_valid(event_details) THEN CAST(event_details AS JSON) END AS details FROM website_activity)
  WHERE details ->> '$.event' = 'search'
), recipe_words AS (
  SELECT recipe_id, flatten(list_transform(list_concat([recipe_name], coalesce(ingredients, []), coalesce(tag_list, [])),
    lambda t: regexp_extract_all(lower(coalesce(t, '')), '[\p{L}\p{M}\p{Nd}]+'))) AS words FROM recipe
), totals AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM recipe_words),
counts AS (
  SELECT recipe_id, word, len(words) AS l, count(*) AS f FROM recipe_words, unnest(words) AS u(word) GROUP BY ALL
), scores AS (
  SELECT term, recipe_id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
  FROM (SELECT DISTINCT term, unnest(regexp_extract_all(term, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM terms)
  JOIN counts USING (word) JOIN (SELECT word, count(*) AS n FROM counts GROUP BY word) USING (word), totals
  GROUP BY term, recipe_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY score DESC, recipe_id) AS rank FROM scores WHERE score > 0
)
SELECT term, CAST(rank AS INTEGER) AS rank, recipe_id, recipe_name, score FROM ranked JOIN recipe USING (recipe_id)
WHERE rank <= 10
"""
