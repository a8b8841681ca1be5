"""Ranking, best-per-group and top-n operators.

``row_number`` followed by a filter on the rank is planned by Spark as a
``WindowGroupLimit``: each task keeps only the first n rows per key before the
shuffle, so a key holding a large share of the rows does not reach the window
whole.  Orderings always end in a unique tie-break so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.text import col_


def _cols(cs) -> list[Column]:
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [col_(c) for c in cs]


def with_row_number(df: DataFrame, keys, order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Add ``row_number() OVER (PARTITION BY keys ORDER BY order)`` as ``name``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(df: DataFrame, keys, order: Sequence[Column], n: int,
                    rank_col: str | None = "rn") -> DataFrame:
    """Exactly the first ``n`` rows per key; ties never extend the list.

    The rank is kept as ``rank_col`` (dropped when ``rank_col`` is None).
    """
    name = rank_col or "__rn"
    out = with_row_number(df, keys, order, name).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def first_per_group(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """The best row per key under ``order`` (``QUALIFY row_number() = 1``)."""
    return top_n_per_group(df, keys, order, 1, rank_col=None)


def most_frequent_per_group(df: DataFrame, keys, value: str, count_name: str = "count") -> DataFrame:
    """Per key, the non-NULL value with the most rows; ties go to the smallest value.

    Counts are pre-aggregated per (key, value) with a map-side combine; the
    winner per key is then an arg-max aggregate (no sort of the whole group).
    NULL values are dropped by counting them as zero and filtering the
    counts, not by filtering the input: a filter on the input would be pushed
    below shared upstream stages and stop Spark from reusing their shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = (df.groupBy(*keys, value).agg(F.count_if(F.col(value).isNotNull()).alias(count_name))
                .where(F.col(count_name) > 0))
    return most_counted_per_group(counts, keys, value, count_name)


def most_counted_per_group(counts: DataFrame, keys, value: str, count_name: str = "count") -> DataFrame:
    """Per key, the ``value`` with the largest count; ties go to the smallest value."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    best = F.min(F.struct((-F.col(count_name)).alias("neg"), F.col(value).alias("v")))
    return (counts.groupBy(*keys).agg(best.alias("__best"))
                  .select(*keys, F.col("__best.v").alias(value),
                          (-F.col("__best.neg")).alias(count_name)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows overall under ``order`` (a top-k report).

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those are merged.
    """
    return df.orderBy(*order).limit(k)
