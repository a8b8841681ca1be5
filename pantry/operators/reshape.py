"""Reshaping operators: rank pivots, metric rows, flattening, exact mean text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def pivot_ranks(df: DataFrame, keys, rank_col: str, measures: dict[str, str], n: int) -> DataFrame:
    """Spread ranked rows side by side: one row per key, columns per rank.

    ``measures`` maps an output name template containing ``{n}`` to an input
    column, e.g. ``{"part_{n}_key": "l_partkey"}``.  Ranks 1..n are fixed, so
    no pass is needed to discover pivot values; missing ranks give NULL.
    This is a conditional aggregate, combined map-side before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = []
    for r in range(1, n + 1):
        for template, source in measures.items():
            aggs.append(F.max(F.when(F.col(rank_col) == r, F.col(source))).alias(template.format(n=r)))
    return df.groupBy(*keys).agg(*aggs)


def metrics_as_rows(df: DataFrame, metrics: Sequence[str], name_col: str = "result_name",
                    value_col: str = "result_value") -> DataFrame:
    """Turn a one-row frame of text measures into (name, value) rows."""
    return df.unpivot([], list(metrics), name_col, value_col)


def explode_with_position(df: DataFrame, array_col: str, keep: Sequence[str],
                          pos_name: str = "position", value_name: str = "value") -> DataFrame:
    """One row per array element with its 1-based position.

    NULL or empty arrays give no rows; NULL elements are kept.
    """
    return (df.select(*keep, F.posexplode(array_col).alias("__pos", value_name))
              .select(*keep, (F.col("__pos") + 1).cast("int").alias(pos_name), value_name))


def decimal_mean_text(total: Column, count: Column, scale: int = 6) -> Column:
    """Mean written with exactly ``scale`` decimals, half away from zero.

    Computed in decimal arithmetic so the text never carries an exponent.
    """
    mean = F.try_divide(total.cast("decimal(38,0)"), count.cast("decimal(38,0)"))
    return mean.cast(f"decimal(38,{scale})").cast("string")
