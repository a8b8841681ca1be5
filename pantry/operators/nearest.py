"""Exact nearest-site search without comparing every point with every site.

Points and sites are mapped to unit vectors and bucketed in a 3-D grid.  Chord
length between unit vectors grows with great-circle distance, so a site closer
than ``side`` (chord) to a point lies in the 3 x 3 x 3 block of cells around
the point's own cell.  Search proceeds in rounds with a doubling cell side:

1. each unresolved point is joined (an equi-join on the cell key) with the sites
   in the 27 cells around its own cell;
2. a point whose best candidate is closer than ``side`` is final, because any
   site outside the block is at least ``side`` away;
3. the rest go to the next round with twice the side.  Once the side exceeds 2
   (the sphere's diameter) every site is in the block, so the loop ends.

The winner among candidates is ranked on the unrounded great-circle distance,
ties to the smaller site id, so the result equals a full comparison.  The work
per point is bounded by the sites in its neighbourhood, not by the site count,
the number of rounds by log2(2 / initial side), and the only shuffles are the
cell-key join and the per-point pick.  The distinct points and each round's
output are checkpointed to the shared folder, so no round re-runs the plan
that produced the points and lineage stays short.

Points are de-duplicated by coordinates first: many rows share a place, so the
search runs once per distinct location and callers join the answer back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.geo import EARTH_RADIUS_M, haversine_m, unit_vector
from pantry.operators.ranking import first_per_group
from pantry.sources.workdir import shared_dir

# Sites per grid cell aimed at when choosing the cell side.
_SITES_PER_CELL = 2.0
# Relative margin keeping the stopping rule safe against floating-point error.
_MARGIN = 1e-9
# Re-estimate the cell side when occupied cells hold this many times the target.
_CLUSTER_FACTOR = 8.0


def _cell_side(n_sites: int) -> float:
    """Cell side giving about ``_SITES_PER_CELL`` sites per cell on the sphere."""
    return min(2.0, max(1e-4, math.sqrt(_SITES_PER_CELL * 4.0 * math.pi / max(n_sites, 1))))


def _with_cell(df: DataFrame, s: float, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(f"{prefix}long"), F.col(f"{prefix}lat"))
    return (df.withColumn(f"{prefix}x", x).withColumn(f"{prefix}y", y).withColumn(f"{prefix}z", z)
              .withColumn(f"{prefix}cx", F.floor(F.col(f"{prefix}x") / s).cast("long"))
              .withColumn(f"{prefix}cy", F.floor(F.col(f"{prefix}y") / s).cast("long"))
              .withColumn(f"{prefix}cz", F.floor(F.col(f"{prefix}z") / s).cast("long")))


def nearest_site(points: DataFrame, sites: DataFrame, site_id: str,
                 site_cols: list[str] | None = None) -> DataFrame:
    """Nearest site for every distinct located point.

    ``points`` needs ``long`` and ``lat``; ``sites`` needs ``site_id``,
    ``long``, ``lat`` and any ``site_cols`` to carry along.  Returns one row
    per distinct non-NULL (long, lat) of ``points`` with the winning site's
    ``site_id``, ``site_cols`` and ``distance_m``.  Sites with NULL
    coordinates never win here; points with no located site are absent.
    """
    site_cols = list(site_cols or [])
    spark = points.sparkSession
    shared_dir(spark)
    located = sites.where(F.col("long").isNotNull() & F.col("lat").isNotNull()).select(
        F.col(site_id).alias("s_id"), *[F.col(c).alias(f"s_{c}") for c in site_cols],
        F.col("long").alias("s_long"), F.col("lat").alias("s_lat"))
    n_sites = located.count()
    out_schema = (f"long double, lat double, {site_id} {sites.schema[site_id].dataType.simpleString()}"
                  + "".join(f", {c} {sites.schema[c].dataType.simpleString()}" for c in site_cols)
                  + ", distance_m double")
    if n_sites == 0:
        return spark.createDataFrame([], out_schema)

    side = _cell_side(n_sites)
    # Sites usually cluster (one country, its cities), so cells hold more than
    # the uniform estimate.  Sites per cell scale with the side squared on the
    # sphere's surface; one measured correction keeps candidate lists short.
    occupied = _with_cell(located, side, "s_").select("s_cx", "s_cy", "s_cz").distinct().count()
    per_cell = n_sites / max(occupied, 1)
    if per_cell > _CLUSTER_FACTOR * _SITES_PER_CELL:
        side = max(1e-4, side * math.sqrt(_SITES_PER_CELL / per_cell))
    pending = (points.where(F.col("long").isNotNull() & F.col("lat").isNotNull())
                     .select(F.col("long").alias("p_long"), F.col("lat").alias("p_lat")).distinct()
                     .checkpoint())
    results = []
    while True:
        site_cells = _with_cell(located, side, "s_")
        offsets = F.sequence(F.lit(-1), F.lit(1))
        probe = (_with_cell(pending, side, "p_")
                 .withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
                 .withColumn("dz", F.explode(offsets))
                 .withColumn("qx", F.col("p_cx") + F.col("dx"))
                 .withColumn("qy", F.col("p_cy") + F.col("dy"))
                 .withColumn("qz", F.col("p_cz") + F.col("dz")))
        cand = probe.join(site_cells, (F.col("qx") == F.col("s_cx")) & (F.col("qy") == F.col("s_cy"))
                          & (F.col("qz") == F.col("s_cz")), "inner")
        cand = cand.select(
            "p_long", "p_lat", "s_id", *[f"s_{c}" for c in site_cols],
            haversine_m("p_long", "p_lat", "s_long", "s_lat").alias("distance_m"),
            F.sqrt(F.pow(F.col("p_x") - F.col("s_x"), 2) + F.pow(F.col("p_y") - F.col("s_y"), 2)
                   + F.pow(F.col("p_z") - F.col("s_z"), 2)).alias("chord"))
        best = first_per_group(cand, ["p_long", "p_lat"],
                               [F.col("distance_m").asc(), F.col("s_id").asc()])
        done = best.where(F.col("chord") < F.lit(side * (1 - _MARGIN))).drop("chord").checkpoint()
        results.append(done)
        if side > 2.0:
            break
        pending = pending.join(done.select("p_long", "p_lat"), ["p_long", "p_lat"], "left_anti")
        side *= 2.0
        if side > 2.0:
            # The next round sees every site and resolves all that is left,
            # so there is nothing to decide on and no need to materialize.
            continue
        pending = pending.checkpoint()
        if pending.isEmpty():
            break

    found = results[0]
    for extra in results[1:]:
        found = found.unionByName(extra)
    return found.select(F.col("p_long").alias("long"), F.col("p_lat").alias("lat"),
                        F.col("s_id").alias(site_id), *[F.col(f"s_{c}").alias(c) for c in site_cols],
                        "distance_m")


#: Cell sides of :func:`sites_within`, as powers of two; the last covers the whole sphere.
_LEVELS = (-20, 1)


def sites_within(points: DataFrame, sites: DataFrame, radius: str) -> DataFrame:
    """Every site nearer to a point than the point's own ``radius`` in metres, with ``distance_m``.

    Both sides need ``long`` and ``lat``; those of the sites come back as ``site_long``
    and ``site_lat``, and all other column names must differ.  Points search a grid whose
    cells are about as wide as their radius, so only sites near them are compared, first
    by the straight line between them.
    """
    chord = 2 * F.sin(F.least(F.col(radius) / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2))) * (1 + _MARGIN) + _MARGIN
    level = F.least(F.greatest(F.ceil(F.log2("chord")), F.lit(_LEVELS[0])), F.lit(_LEVELS[1])).cast("int")
    axes = ["x", "y", "z"]
    cells = lambda prefix: [F.floor(F.col(f"{prefix}{a}") / F.pow(F.lit(2.0), F.col("level"))).cast("long") for a in axes]
    # A few points can meet very many sites, so they are dealt to all tasks however small they are.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    around = (points.where(F.col(radius) > 0).withColumn("chord", chord).withColumn("level", level)
              .withColumns(dict(zip(["px", "py", "pz"], unit_vector("long", "lat")))).repartition(tasks, "long", "lat"))
    for axis, cell in zip(axes, cells("p")):
        around = around.select("*", F.explode(F.sequence(cell - 1, cell + 1)).alias(f"cell_{axis}"))
    held = (sites.where("long IS NOT NULL AND lat IS NOT NULL")
            .withColumnsRenamed({"long": "site_long", "lat": "site_lat"})
            .withColumns(dict(zip(["sx", "sy", "sz"], unit_vector("site_long", "site_lat"))))
            .join(F.broadcast(around.select("level").distinct()))  # At most one row per cell side.
            .withColumns({f"cell_{axis}": cell for axis, cell in zip(axes, cells("s"))}))
    keys = ["level", *[f"cell_{axis}" for axis in axes]]
    apart = sum((F.col(f"p{a}") - F.col(f"s{a}")) * (F.col(f"p{a}") - F.col(f"s{a}")) for a in axes)
    return (around.join(held, keys).where(apart <= F.col("chord") * F.col("chord"))
            .withColumn("distance_m", haversine_m("site_long", "site_lat", "long", "lat"))
            .where(F.col("distance_m") < F.col(radius))
            .drop("chord", *keys, *[f"{side}{a}" for side in "ps" for a in axes]))
