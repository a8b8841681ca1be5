"""Where new supplier sites would bring customers nearer to a supplier."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.geo import METRES_PER_MILE
from pantry.operators.nearest import nearest_site, sites_within
from pantry.plans.places import _NEAREST_CTE, _haversine_sql, geocode_addresses, supplier_locations
from pantry.sources.workdir import new_output_dir

SITES = 5
#: A site gains a customer only if it is nearer by more than this many metres.
LEAST_GAIN_M = 1.0

PLANNED = ("step int, city_name string, state_abbr string, lat double, long double, customers_gained bigint, "
           "miles_saved double")


def served_places(cities: DataFrame, addresses: DataFrame, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Customers per location, with the metres to their nearest supplier."""
    nearest = nearest_site(cities, supplier_locations(suppliers, cities), "supplier_id")
    served = cities.select("city_name", "state_abbr", "lat", "long").join(
        nearest.select("long", "lat", "distance_m"), ["long", "lat"], "left")
    located = customers.select("customer_id").join(geocode_addresses(addresses, served, ("distance_m",)), "customer_id")
    return (located.where("distance_m IS NOT NULL").groupBy("long", "lat")
            .agg(F.min("distance_m").alias("present_m"), F.count("*").alias("customers")))


def plan_supplier_sites(cities: DataFrame, addresses: DataFrame, customers: DataFrame, suppliers: DataFrame,
                        sites: int = SITES) -> DataFrame:
    """Places for up to ``sites`` new suppliers, each chosen when those before it are open.

    Every step opens the gazetteer place that saves customers most metres in all, ties to
    the lower lat, long, city and state, and stops early when none gains anybody.
    Customers are taken by location, and a place is compared only with locations that it
    could serve better, so the work follows the map and not the number of customers.
    Savings are compared in whole millimetres, so the order of summing doesn't decide.
    """
    spark = cities.sparkSession
    folder = new_output_dir(spark, "supplier_sites")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Rows reread from a table, so that no step plans or repeats the steps before it."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    candidates = (cities.where("lat IS NOT NULL AND long IS NOT NULL")
                  .select("city_name", "state_abbr", "lat", "long").distinct())
    places = stored(served_places(cities, addresses, customers, suppliers), "places")
    reach = places.select("long", "lat", (F.col("present_m") - LEAST_GAIN_M).alias("reach_m"))
    pairs = stored(sites_within(reach, candidates, "reach_m").drop("reach_m"), "pairs")
    site = ["site_lat", "site_long", "city_name", "state_abbr"]
    nearer = F.col("distance_m") < F.col("present_m") - LEAST_GAIN_M
    opened: list[tuple] = []
    while len(opened) < sites:
        gained = pairs.join(places, ["long", "lat"]).where(nearer)
        best = (gained.groupBy(*site).agg(F.sum((F.col("present_m") - F.col("distance_m")) * F.col("customers")).alias("saved"),
                                          F.sum("customers").alias("gained"))
                .orderBy(F.round("saved", 3).desc(), *site).first())
        if best is None:
            break
        opened.append((len(opened) + 1, best.city_name, best.state_abbr, best.site_lat, best.site_long, best.gained,
                       best.saved / METRES_PER_MILE))
        if len(opened) < sites:
            new = pairs.where(functools.reduce(lambda a, b: a & b, [F.col(c) == F.lit(best[c]) for c in site]))
            places = stored(places.join(new.select("long", "lat", "distance_m"), ["long", "lat"], "left")
                            .select("long", "lat", F.when(nearer, F.col("distance_m")).otherwise(F.col("present_m")).alias("present_m"),
                                    "customers"), f"places{len(opened)}")
    return spark.createDataFrame(opened, PLANNED)


def _steps_sql(sites: int) -> str:
    """The choice of one site after another, each step with its own present distances."""
    steps = []
    for n in range(1, sites + 1):
        steps.append(f"""best{n} AS MATERIALIZED (
  SELECT {n} AS step, city_name, state_abbr, site_lat, site_long, sum(customers) AS gained,
         sum((present - metres) * customers) AS saved
  FROM pairs JOIN places{n} USING (place) WHERE metres < present - 1
  GROUP BY city_name, state_abbr, site_lat, site_long
  ORDER BY round(saved, 3) DESC, site_lat, site_long, city_name, state_abbr LIMIT 1
), places{n + 1} AS MATERIALIZED (
  SELECT place, customers, CASE WHEN metres < present - 1 THEN metres ELSE present END AS present
  FROM places{n} LEFT JOIN (SELECT pairs.* FROM pairs JOIN best{n} USING (city_name, state_abbr, site_lat, site_long))
  USING (place)
)""")
    return ", ".join(steps) + " " + " UNION ALL ".join(f"SELECT * FROM best{n}" for n in range(1, sites + 1))


PLAN_SUPPLIER_SITES_SQL = f"""
WITH {_NEAREST_CTE.replace("pairs", "supplier_pairs")}, places1 AS MATERIALIZED (
  SELECT [g."long", g.lat] AS place, min(distance_m) AS present, count(*) AS customers
  FROM nearest JOIN geocoded g USING (customer_id) WHERE distance_m IS NOT NULL GROUP BY 1
), pairs AS MATERIALIZED (
  SELECT * FROM (
    SELECT place, city_name, state_abbr, lat AS site_lat, "long" AS site_long,
           {_haversine_sql('"long"', 'lat', 'place[1]', 'place[2]')} AS metres, present AS first_m
    FROM places1 CROSS JOIN (SELECT DISTINCT city_name, state_abbr, lat, "long" FROM us_cities WHERE lat + "long" IS NOT NULL))
  WHERE metres < first_m - 1
), chosen AS (WITH {_steps_sql(SITES)})
SELECT CAST(step AS INT) AS step, city_name, state_abbr, site_lat AS lat, site_long AS "long",
       CAST(gained AS BIGINT) AS customers_gained, saved / 1609 AS miles_saved
FROM chosen ORDER BY step
"""
