"""Address validation, geocoding, supplier placement and distance reports.

Customer addresses are typed by hand and link to the ``us_cities`` gazetteer
by text, which is neither clean nor unique.  The rule used throughout: an
address names a place when ``upper(trim(city))`` and ``upper(trim(state))``
equal the same normalization of a gazetteer row (only outer spaces are
trimmed; a trailing tab keeps an address invalid).

Plan notes:

* The gazetteer is a small, fixed-size dimension; joins against it are planned
  as broadcast hash joins from its measured size, so the growing address
  table is never shuffled for them.
* "Best match per customer" is ``row_number`` + filter, which Spark turns into
  a partial ``WindowGroupLimit`` before the shuffle.
* The nearest supplier is found by the grid search in
  :mod:`pantry.operators.nearest`, once per gazetteer place; addresses that name
  a place take its answer along, so customers and addresses are read once and no
  customer-by-supplier product is formed.
* Store coordinates are looked up once (a handful of rows) and enter the
  distance expressions as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.geo import haversine_m, whole_miles
from pantry.functions.text import contains_any_ignore_case, full_name, normalize_place
from pantry.operators.nearest import nearest_site
from pantry.operators.ranking import first_per_group
from pantry.sources.store import append_missing_copies

# Stores the affected-area reports measure from: name -> (city_name, state_abbr).
DEFAULT_STORES: dict[str, tuple[str, str]] = {"chicago": ("CHICAGO", "IL"), "gary": ("GARY", "IN")}

# Affected towns: state -> fragments of the city name (case-insensitive substring).
DEFAULT_AREAS: dict[str, list[str]] = {
    "KY": ["concord", "georgetown", "ashland"],
    "CA": ["oakland", "pleasant hill"],
    "TX": ["arlington", "brownsville"],
}


# ----------------------------------------------------------------------------
# Gazetteer matching
# ----------------------------------------------------------------------------

def normalized_places(cities: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Gazetteer rows keyed by normalized city and state, with ``carry`` columns."""
    return cities.select(normalize_place("city_name").alias("place_city"),
                         normalize_place("state_abbr").alias("place_state"), "lat", "long", *carry)


def address_matches(addresses: DataFrame, cities: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every (address row, gazetteer row) pair naming the same place."""
    places = normalized_places(cities, carry)
    a = addresses.withColumn("city_norm", normalize_place("customer_city")) \
                 .withColumn("state_norm", normalize_place("customer_state"))
    return a.join(places, (F.col("city_norm") == F.col("place_city"))
                  & (F.col("state_norm") == F.col("place_state")), "inner")


def _location_order():
    return [F.col("lat").asc_nulls_last(), F.col("long").asc_nulls_last()]


def duplicate_places(cities: DataFrame) -> DataFrame:
    """Normalized (city, state) names listed more than once, with their spread."""
    return (normalized_places(cities)
            .groupBy(F.col("place_city").alias("city"), F.col("place_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("place_rows"),
                 F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("long").alias("min_long"), F.max("long").alias("max_long"))
            .where(F.col("place_rows") > 1))


def validate_addresses(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Every address row (repeats kept) labelled valid or with why it fails.

    ``place_rows`` is the number of gazetteer rows naming the place.  The
    gazetteer is first reduced to one row per normalized place, so the join
    cannot multiply address rows.
    """
    counts = (normalized_places(cities).groupBy("place_city", "place_state")
              .agg(F.count(F.lit(1)).alias("place_rows")))
    a = addresses.select("customer_id", "customer_city", "customer_state",
                         normalize_place("customer_city").alias("city_norm"),
                         normalize_place("customer_state").alias("state_norm"))
    joined = a.join(counts, (F.col("city_norm") == F.col("place_city"))
                    & (F.col("state_norm") == F.col("place_state")), "left")
    reason = (F.when(F.col("customer_city").isNull(), "null_city")
               .when(F.col("customer_state").isNull(), "null_state")
               .when(F.col("place_rows").isNull(), "unknown_place")
               .otherwise("valid"))
    return joined.select("customer_id", "customer_city", "customer_state", "city_norm", "state_norm",
                         (reason == "valid").alias("is_valid"), reason.alias("reason"),
                         F.coalesce("place_rows", F.lit(0)).cast("long").alias("place_rows"))


ADDRESS_CHECK_SCHEMA = ("customer_id BIGINT, customer_city STRING, customer_state STRING, city_norm STRING, "
                        "state_norm STRING, is_valid BOOLEAN, reason STRING, place_rows BIGINT")


def publish_address_checks(checked: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid addresses and, separately, invalid ones with their reason.

    Address rows may repeat, so each table receives the copies of each row it
    lacks; re-running over the same input leaves both tables unchanged and
    nothing already written is removed.
    """
    checked = checked.persist()
    try:
        append_missing_copies(checked.where(F.col("is_valid")), valid_path, ADDRESS_CHECK_SCHEMA)
        append_missing_copies(checked.where(~F.col("is_valid")), quarantine_path, ADDRESS_CHECK_SCHEMA)
    finally:
        checked.unpersist()


def geocode_addresses(addresses: DataFrame, cities: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One location per customer with a known place: the lowest-latitude match.

    Ties go to the lower longitude, then the smaller typed city and state.
    ``customer_city_upper`` is the typed city upper-cased but not trimmed.
    ``carry`` names further gazetteer columns to keep; they must depend on the
    coordinates only.
    """
    m = address_matches(addresses, cities, carry).select(
        "customer_id", F.upper("customer_city").alias("customer_city_upper"),
        F.col("customer_state").alias("customer_state_abbr"), "lat", "long", *carry)
    return first_per_group(m, "customer_id", _location_order() + [
        F.col("customer_city_upper").asc_nulls_last(), F.col("customer_state_abbr").asc_nulls_last()])


def valid_customers(customers: DataFrame, addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Customers with at least one address naming a known place."""
    matched = address_matches(addresses, cities).select("customer_id")
    return (customers.join(matched, "customer_id", "left_semi")
                     .select("customer_id", "first_name", "last_name", "email"))


# ----------------------------------------------------------------------------
# Suppliers
# ----------------------------------------------------------------------------

def _supplier_place_match(suppliers: DataFrame, cities: DataFrame):
    # Suppliers are placed on the raw gazetteer: no trimming on either side.
    return ((cities["city_name"] == F.upper(suppliers["supplier_city"]))
            & (cities["state_abbr"] == suppliers["supplier_state"]))


def supplier_locations(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """Each supplier at every raw gazetteer row of its city and state."""
    c = cities.select("city_name", "state_abbr", "lat", "long")
    return (suppliers.join(c, _supplier_place_match(suppliers, c), "inner")
                     .select("supplier_id", "supplier_name", "supplier_city", "supplier_state",
                             "lat", "long"))


def unlocated_suppliers(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """Suppliers whose place is not in the raw gazetteer; they never compete."""
    c = cities.select("city_name", "state_abbr")
    return (suppliers.join(c, _supplier_place_match(suppliers, c), "left_anti")
                     .select("supplier_id", "supplier_name", "supplier_city", "supplier_state"))


def nearest_supplier_all(cities: DataFrame, addresses: DataFrame, customers: DataFrame,
                         suppliers: DataFrame) -> DataFrame:
    """Closest supplier location per valid customer, unordered.

    Ranked on the unrounded great-circle distance, ties to the lower
    supplier_id.  A customer whose location has no coordinates (or when no
    supplier location has any) gets the lowest supplier_id and NULL miles.
    Empty when no supplier is placed at all.
    """
    sites = supplier_locations(suppliers, cities)
    best = nearest_site(cities, sites, "supplier_id", ["supplier_name"])
    served = cities.select("city_name", "state_abbr", "lat", "long").join(best, ["long", "lat"], "left")
    winner = ("supplier_id", "supplier_name", "distance_m")
    joined = customers.select("customer_id", "first_name", "last_name", "email").join(
        geocode_addresses(addresses, served, winner).select("customer_id", *winner), "customer_id")
    # Customers without a located winner take the lowest supplier_id among all
    # supplier locations (NULL distances rank by supplier_id).  That is one row
    # of a small table, looked up once.
    fb = sites.agg(F.min(F.struct("supplier_id", "supplier_name")).alias("fb")).first().fb
    fb_id, fb_name = (fb.supplier_id, fb.supplier_name) if fb is not None else (None, None)
    if fb_id is None:
        joined = joined.where(F.lit(False))
    return joined.select(
        "customer_id", "first_name", "last_name", "email",
        F.coalesce(F.col("supplier_id"), F.lit(fb_id).cast("long")).alias("supplier_id"),
        F.when(F.col("supplier_id").isNotNull(), F.col("supplier_name"))
         .otherwise(F.lit(fb_name).cast("string")).alias("supplier_name"),
        whole_miles("distance_m").alias("miles_from_customer"))


def nearest_supplier(cities: DataFrame, addresses: DataFrame, customers: DataFrame,
                     suppliers: DataFrame) -> DataFrame:
    """Closest supplier per valid customer, ordered by last and first name."""
    return nearest_supplier_all(cities, addresses, customers, suppliers).orderBy(
        F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), "customer_id")


def nearest_supplier_count(cities: DataFrame, addresses: DataFrame, customers: DataFrame,
                           suppliers: DataFrame) -> DataFrame:
    """Number of customers the nearest-supplier report returns.

    Counted without searching: valid customers, or 0 when no supplier is
    placed.  Both counts come from one aggregate over a union, so no join of
    one-row frames is needed.
    """
    vc = valid_customers(customers, addresses, cities).select(F.lit(1).alias("kind"))
    sl = supplier_locations(suppliers, cities).select(F.lit(2).alias("kind"))
    agg = vc.unionByName(sl).agg(F.count_if(F.col("kind") == 1).alias("c"),
                                 F.count_if(F.col("kind") == 2).alias("s"))
    return agg.select(F.when(F.col("s") > 0, F.col("c")).otherwise(F.lit(0)).cast("long")
                      .alias("customer_count"))


def supplier_service_areas(nearest: DataFrame) -> DataFrame:
    """Per supplier: customers it is nearest for, mean and largest miles."""
    return nearest.groupBy("supplier_id").agg(
        F.first("supplier_name", ignorenulls=True).alias("supplier_name"),
        F.count(F.lit(1)).alias("customers"),
        F.round(F.try_divide(F.sum("miles_from_customer").cast("decimal(38,0)"),
                             F.count("miles_from_customer").cast("decimal(38,0)")), 6)
         .cast("double").alias("avg_miles"),
        F.max("miles_from_customer").alias("max_miles"))


DEFAULT_COVERAGE_MILES = 250


def supplier_coverage_by_state(cities: DataFrame, addresses: DataFrame, customers: DataFrame,
                               suppliers: DataFrame, max_miles: int = DEFAULT_COVERAGE_MILES) -> DataFrame:
    """Per state of the customer's location: how well the nearest suppliers cover it.

    For planning new supplier sites: customers with a nearest supplier, how
    many of them are farther than ``max_miles`` (or have no known distance),
    and the mean and largest distance.  The state is the customer's typed
    state of the chosen location, normalized.
    """
    nearest = nearest_supplier_all(cities, addresses, customers, suppliers)
    states = geocode_addresses(addresses, cities).select(
        "customer_id", normalize_place("customer_state_abbr").alias("state"))
    miles = F.col("miles_from_customer")
    return (nearest.join(states, "customer_id").groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(miles.isNull() | (miles > max_miles)).alias("far_customers"),
        F.round(F.try_divide(F.sum(miles).cast("decimal(38,0)"), F.count(miles).cast("decimal(38,0)")), 6)
         .cast("double").alias("avg_miles"),
        F.max(miles).alias("max_miles")))


# ----------------------------------------------------------------------------
# Stores and affected areas
# ----------------------------------------------------------------------------

def store_points(cities: DataFrame, stores: dict[str, tuple[str, str]]) -> dict[str, tuple] | None:
    """Coordinates of each store: its lowest-latitude gazetteer row.

    Looks up only the named places (a few rows reach the driver).  Returns None
    when a store is missing from the gazetteer.
    """
    cond = F.lit(False)
    for city, state in stores.values():
        cond = cond | ((F.col("city_name") == city) & (F.col("state_abbr") == state))
    rows = (first_per_group(cities.where(cond).select("city_name", "state_abbr", "lat", "long"),
                            ["city_name", "state_abbr"], _location_order()).collect())
    found = {(r.city_name, r.state_abbr): (r.long, r.lat) for r in rows}
    points = {}
    for name, key in stores.items():
        if key not in found:
            return None
        points[name] = found[key]
    return points


def _store_miles(points: dict[str, tuple], lon: str = "long", lat: str = "lat"):
    cols = {}
    for name, (slon, slat) in points.items():
        if slon is None or slat is None:
            cols[name] = F.lit(None).cast("double")
        else:
            cols[name] = haversine_m(lon, lat, F.lit(float(slon)), F.lit(float(slat)))
    return cols


def store_distances(addresses: DataFrame, cities: DataFrame,
                    stores: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Whole miles from each geocoded customer to each store.

    Empty when a store is not in the gazetteer.
    """
    stores = stores or DEFAULT_STORES
    located = geocode_addresses(addresses, cities)
    points = store_points(cities, stores)
    if points is None:
        located = located.where(F.lit(False))
        points = {name: (None, None) for name in stores}
    metres = _store_miles(points)
    return located.select("customer_id", *[whole_miles(m).alias(f"{name}_store_distance_miles")
                                           for name, m in metres.items()])


def affected_area_filter(state_col: str, city_col: str, areas: dict[str, list[str]]):
    """Raw state equal to an area state and trimmed city containing a fragment.

    A redundant ``state IN (...)`` lets the scan skip other states.
    """
    cond = F.lit(False)
    for state, fragments in areas.items():
        cond = cond | ((F.col(state_col) == state)
                       & contains_any_ignore_case(F.trim(F.col(city_col)), fragments))
    return F.col(state_col).isin(list(areas)) & cond


def affected_area_addresses(addresses: DataFrame, areas: dict[str, list[str]] | None = None) -> DataFrame:
    """Address rows (repeats kept) inside the affected towns, as stored."""
    areas = areas or DEFAULT_AREAS
    return (addresses.where(affected_area_filter("customer_state", "customer_city", areas))
                     .select("customer_id", "customer_city", "customer_state"))


def active_preference_counts(survey: DataFrame) -> DataFrame:
    """Active survey rows per customer, repeats and unknown tags included."""
    return (survey.where(F.col("is_active"))
                  .groupBy("customer_id").agg(F.count(F.lit(1)).alias("food_pref_count")))


def affected_customer_matches(addresses: DataFrame, cities: DataFrame,
                              areas: dict[str, list[str]] | None = None) -> DataFrame:
    """Affected address rows joined to their gazetteer rows.

    Matching uses ``lower(trim(city))`` and ``upper(trim(state))``; the area
    test then applies to the raw state and trimmed city.
    """
    areas = areas or DEFAULT_AREAS
    a = (addresses.where(affected_area_filter("customer_state", "customer_city", areas))
                  .withColumn("m_city", F.lower(F.trim("customer_city")))
                  .withColumn("m_state", F.upper(F.trim("customer_state"))))
    c = cities.select(F.lower(F.trim("city_name")).alias("g_city"),
                      F.upper(F.trim("state_abbr")).alias("g_state"), "lat", "long")
    return a.join(c, (F.col("m_city") == F.col("g_city")) & (F.col("m_state") == F.col("g_state")), "inner")


def affected_customers_dedup(cities: DataFrame, addresses: DataFrame, customers: DataFrame,
                             survey: DataFrame, areas: dict[str, list[str]] | None = None,
                             stores: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One row per affected customer with whole miles to each store.

    Among a customer's kept matches the lowest gazetteer latitude wins, then
    longitude, then the typed city and state.  Customers absent from
    ``customers`` or without an active preference are dropped; the result is
    empty when a store is missing from the gazetteer.
    """
    stores = stores or DEFAULT_STORES
    best = first_per_group(affected_customer_matches(addresses, cities, areas), "customer_id",
                           _location_order() + [F.col("customer_city").asc_nulls_last(),
                                                F.col("customer_state").asc_nulls_last()])
    points = store_points(cities, stores)
    if points is None:
        best = best.where(F.lit(False))
        points = {name: (None, None) for name in stores}
    metres = _store_miles(points)
    names = customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    prefs = active_preference_counts(survey)
    return (best.join(names, "customer_id").join(prefs, "customer_id")
                .select("customer_id", "customer_name", "customer_city", "customer_state",
                        "food_pref_count",
                        *[whole_miles(m).alias(f"{n}_store_distance_miles") for n, m in metres.items()],
                        *[m.alias(f"__{n}_m") for n, m in metres.items()]))


def store_rows(cities: DataFrame, stores: dict[str, tuple[str, str]]) -> dict[str, list[tuple]]:
    """Every gazetteer row (long, lat) of each store, as stored; a few rows reach the driver."""
    cond = F.lit(False)
    for city, state in stores.values():
        cond = cond | ((F.col("city_name") == city) & (F.col("state_abbr") == state))
    found: dict[tuple, list] = {}
    for r in cities.where(cond).select("city_name", "state_abbr", "long", "lat").collect():
        found.setdefault((r.city_name, r.state_abbr), []).append((r.long, r.lat))
    return {name: found.get(key, []) for name, key in stores.items()}


def affected_customer_distances_weighted(cities: DataFrame, addresses: DataFrame, customers: DataFrame,
                                         survey: DataFrame, areas: dict[str, list[str]] | None = None,
                                         stores: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The affected-customer report with its row multiplication kept as a count.

    Matching address rows against every gazetteer row, and the report's join of
    matches with themselves, repeat each of a customer's k kept matches k times
    and once per gazetteer row of each store.  Instead of emitting those copies
    (k squared rows for one customer), each distinct report row appears once
    with ``copies``, the number of times the multiplied report holds it.  The
    per-customer k is a grouped count, so a customer with many matches is
    never expanded.
    """
    stores = stores or DEFAULT_STORES
    kept = affected_customer_matches(addresses, cities, areas)
    k = kept.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
    names = customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    prefs = active_preference_counts(survey)
    rows = kept.join(k, "customer_id").join(names, "customer_id").join(prefs, "customer_id")
    # Each store contributes one distance column per gazetteer row it has;
    # every combination is a distinct report row (no rows when a store is missing).
    points = store_rows(cities, stores)
    combos = [[]]
    for name in stores:
        combos = [c + [(name, p)] for c in combos for p in points[name]]
    variants = F.array(*[F.struct(*[whole_miles(haversine_m("long", "lat", F.lit(lon).cast("double"),
                                                             F.lit(lat).cast("double")))
                                    .alias(f"{name}_store_distance_miles") for name, (lon, lat) in combo])
                         for combo in combos]) if combos and combos[0] else None
    if variants is None:
        return rows.where(F.lit(False)).select(
            "customer_id", "customer_name", "customer_city", "customer_state", "food_pref_count",
            *[F.lit(None).cast("long").alias(f"{n}_store_distance_miles") for n in stores],
            F.lit(0).cast("long").alias("copies"))
    out_cols = ["customer_id", "customer_name", "customer_city", "customer_state", "food_pref_count"]
    expanded = rows.select(*out_cols, "k", F.explode(variants).alias("v")).select(
        *out_cols, *[F.col(f"v.{n}_store_distance_miles") for n in stores], "k")
    return expanded.groupBy(*out_cols, *[f"{n}_store_distance_miles" for n in stores]).agg(
        F.sum("k").cast("long").alias("copies"))


def affected_customer_distances_dedup(cities, addresses, customers, survey, areas=None,
                                      stores=None) -> DataFrame:
    """The affected-customer report, one row per customer, ordered by name."""
    out = affected_customers_dedup(cities, addresses, customers, survey, areas, stores)
    return (out.drop(*[c for c in out.columns if c.startswith("__")])
               .orderBy(F.col("customer_name").asc_nulls_last(), "customer_id"))


def affected_customer_nearest_store(cities, addresses, customers, survey, areas=None) -> DataFrame:
    """Which of the two stores is nearer to each affected customer, and how far."""
    out = affected_customers_dedup(cities, addresses, customers, survey, areas, DEFAULT_STORES)
    chicago, gary = F.col("__chicago_m"), F.col("__gary_m")
    nearer = (F.when(chicago.isNull() | gary.isNull(), F.lit(None).cast("string"))
               .when(chicago <= gary, "chicago").otherwise("gary"))
    metres = F.when(chicago <= gary, chicago).otherwise(gary)
    return out.select("customer_id", "customer_name", nearer.alias("nearer_store"),
                      whole_miles(metres).alias("nearer_store_miles"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).  Written the direct way -- including a brute-force
# customer-by-supplier comparison -- so tests check the Spark plans against an
# independent formulation over small tables.
# ---------------------------------------------------------------------------

def _haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    root = (f"sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    return f"(2 * 6371008.8 * asin(CASE WHEN {root} > 1.0 THEN 1.0 ELSE {root} END))"


_MATCHES_CTE = """
places AS (
  SELECT upper(trim(city_name, ' ')) AS place_city, upper(trim(state_abbr, ' ')) AS place_state,
         lat, "long"
  FROM us_cities
),
matches AS (
  SELECT a.customer_id, a.customer_city, a.customer_state, p.lat, p."long"
  FROM customer_address a
  JOIN places p ON p.place_city = upper(trim(a.customer_city, ' '))
               AND p.place_state = upper(trim(a.customer_state, ' '))
)"""

_GEOCODE_CTE = _MATCHES_CTE + """,
geocoded AS (
  SELECT customer_id, customer_city_upper, customer_state_abbr, lat, "long" FROM (
    SELECT customer_id, upper(customer_city) AS customer_city_upper,
           customer_state AS customer_state_abbr, lat, "long",
           row_number() OVER (PARTITION BY customer_id ORDER BY lat ASC NULLS LAST,
             "long" ASC NULLS LAST, upper(customer_city) ASC NULLS LAST,
             customer_state ASC NULLS LAST) AS rn
    FROM matches) WHERE rn = 1
)"""

DUPLICATE_PLACES_SQL = """
SELECT upper(trim(city_name, ' ')) AS city, upper(trim(state_abbr, ' ')) AS state,
       CAST(count(*) AS BIGINT) AS place_rows, min(lat) AS min_lat, max(lat) AS max_lat,
       min("long") AS min_long, max("long") AS max_long
FROM us_cities GROUP BY 1, 2 HAVING count(*) > 1
"""

VALIDATE_CUSTOMER_ADDRESSES_SQL = """
WITH counts AS (
  SELECT upper(trim(city_name, ' ')) AS c, upper(trim(state_abbr, ' ')) AS s, count(*) AS n
  FROM us_cities GROUP BY 1, 2
)
SELECT CAST(a.customer_id AS BIGINT) AS customer_id, a.customer_city, a.customer_state,
       upper(trim(a.customer_city, ' ')) AS city_norm, upper(trim(a.customer_state, ' ')) AS state_norm,
       (a.customer_city IS NOT NULL AND a.customer_state IS NOT NULL AND n.n IS NOT NULL) AS is_valid,
       CASE WHEN a.customer_city IS NULL THEN 'null_city'
            WHEN a.customer_state IS NULL THEN 'null_state'
            WHEN n.n IS NULL THEN 'unknown_place' ELSE 'valid' END AS reason,
       CAST(coalesce(n.n, 0) AS BIGINT) AS place_rows
FROM customer_address a
LEFT JOIN counts n ON n.c = upper(trim(a.customer_city, ' ')) AND n.s = upper(trim(a.customer_state, ' '))
"""

GEOCODE_ADDRESSES_SQL = f"""
WITH {_GEOCODE_CTE}
SELECT CAST(customer_id AS BIGINT) AS customer_id, customer_city_upper, customer_state_abbr, lat, "long"
FROM geocoded
"""

VALID_CUSTOMERS_SQL = f"""
WITH {_MATCHES_CTE}
SELECT CAST(customer_id AS BIGINT) AS customer_id, first_name, last_name, email
FROM customer_data WHERE customer_id IN (SELECT customer_id FROM matches)
"""

SUPPLIER_LOCATIONS_SQL = """
SELECT CAST(s.supplier_id AS BIGINT) AS supplier_id, s.supplier_name, s.supplier_city, s.supplier_state,
       c.lat, c."long"
FROM supplier_info s JOIN us_cities c
  ON c.city_name = upper(s.supplier_city) AND c.state_abbr = s.supplier_state
"""

UNLOCATED_SUPPLIERS_SQL = """
SELECT CAST(s.supplier_id AS BIGINT) AS supplier_id, s.supplier_name, s.supplier_city, s.supplier_state
FROM supplier_info s
WHERE NOT EXISTS (SELECT 1 FROM us_cities c
                  WHERE c.city_name = upper(s.supplier_city) AND c.state_abbr = s.supplier_state)
"""

_NEAREST_CTE = _GEOCODE_CTE + f""",
sites AS ({SUPPLIER_LOCATIONS_SQL}),
pairs AS (
  SELECT d.customer_id, d.first_name, d.last_name, d.email, s.supplier_id, s.supplier_name,
         {_haversine_sql('g."long"', 'g.lat', 's."long"', 's.lat')} AS distance_m
  FROM customer_data d JOIN geocoded g ON g.customer_id = d.customer_id CROSS JOIN sites s
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY distance_m ASC NULLS LAST, supplier_id) AS rn
    FROM pairs) WHERE rn = 1
)"""

NEAREST_SUPPLIER_SQL = f"""
WITH {_NEAREST_CTE}
SELECT CAST(customer_id AS BIGINT) AS customer_id, first_name, last_name, email,
       CAST(supplier_id AS BIGINT) AS supplier_id, supplier_name,
       CAST(round(distance_m / 1609) AS BIGINT) AS miles_from_customer
FROM nearest
ORDER BY last_name NULLS LAST, first_name NULLS LAST, customer_id
"""

NEAREST_SUPPLIER_COUNT_SQL = f"""
WITH {_NEAREST_CTE}
SELECT CAST(count(*) AS BIGINT) AS customer_count FROM nearest
"""

SUPPLIER_SERVICE_AREAS_SQL = f"""
WITH {_NEAREST_CTE},
report AS (SELECT supplier_id, supplier_name, CAST(round(distance_m / 1609) AS BIGINT) AS miles FROM nearest)
SELECT CAST(supplier_id AS BIGINT) AS supplier_id, min(supplier_name) AS supplier_name,
       CAST(count(*) AS BIGINT) AS customers, round(avg(miles), 6) AS avg_miles,
       max(miles) AS max_miles
FROM report GROUP BY supplier_id
"""


def _store_cte(name: str, city: str, state: str) -> str:
    return f"""{name} AS (
  SELECT lat, "long" FROM us_cities WHERE city_name = '{city}' AND state_abbr = '{state}'
  ORDER BY lat ASC NULLS LAST, "long" ASC NULLS LAST LIMIT 1
)"""


STORE_DISTANCES_SQL = f"""
WITH {_GEOCODE_CTE}, {_store_cte('chicago', 'CHICAGO', 'IL')}, {_store_cte('gary', 'GARY', 'IN')}
SELECT CAST(g.customer_id AS BIGINT) AS customer_id,
  CAST(round({_haversine_sql('g."long"', 'g.lat', 'c."long"', 'c.lat')} / 1609) AS BIGINT)
    AS chicago_store_distance_miles,
  CAST(round({_haversine_sql('g."long"', 'g.lat', 'y."long"', 'y.lat')} / 1609) AS BIGINT)
    AS gary_store_distance_miles
FROM geocoded g CROSS JOIN chicago c CROSS JOIN gary y
"""

_AREA_SQL = """(
  (customer_state = 'KY' AND (trim(customer_city, ' ') ILIKE '%concord%' OR trim(customer_city, ' ') ILIKE '%georgetown%'
                               OR trim(customer_city, ' ') ILIKE '%ashland%'))
  OR (customer_state = 'CA' AND (trim(customer_city, ' ') ILIKE '%oakland%' OR trim(customer_city, ' ') ILIKE '%pleasant hill%'))
  OR (customer_state = 'TX' AND (trim(customer_city, ' ') ILIKE '%arlington%' OR trim(customer_city, ' ') ILIKE '%brownsville%'))
)"""

AFFECTED_AREA_ADDRESSES_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id, customer_city, customer_state
FROM customer_address WHERE {_AREA_SQL}
"""

_AFFECTED_CTE = f"""
kept AS (
  SELECT a.customer_id, a.customer_city, a.customer_state, c.lat, c."long"
  FROM customer_address a JOIN us_cities c
    ON lower(trim(c.city_name, ' ')) = lower(trim(a.customer_city, ' '))
   AND upper(trim(c.state_abbr, ' ')) = upper(trim(a.customer_state, ' '))
  WHERE {_AREA_SQL}
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lat ASC NULLS LAST, "long" ASC NULLS LAST,
                                 customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
    FROM kept) WHERE rn = 1
),
prefs AS (SELECT customer_id, count(*) AS n FROM customer_survey WHERE is_active GROUP BY customer_id),
{_store_cte('chicago', 'CHICAGO', 'IL')}, {_store_cte('gary', 'GARY', 'IN')},
measured AS (
  SELECT b.customer_id, d.first_name || ' ' || d.last_name AS customer_name, b.customer_city,
         b.customer_state, p.n AS food_pref_count,
         {_haversine_sql('b."long"', 'b.lat', 'c."long"', 'c.lat')} AS chicago_m,
         {_haversine_sql('b."long"', 'b.lat', 'y."long"', 'y.lat')} AS gary_m
  FROM best b JOIN customer_data d ON d.customer_id = b.customer_id
  JOIN prefs p ON p.customer_id = b.customer_id CROSS JOIN chicago c CROSS JOIN gary y
)"""

AFFECTED_CUSTOMER_DISTANCES_DEDUP_SQL = f"""
WITH {_AFFECTED_CTE}
SELECT CAST(customer_id AS BIGINT) AS customer_id, customer_name, customer_city, customer_state,
       CAST(food_pref_count AS BIGINT) AS food_pref_count,
       CAST(round(chicago_m / 1609) AS BIGINT) AS chicago_store_distance_miles,
       CAST(round(gary_m / 1609) AS BIGINT) AS gary_store_distance_miles
FROM measured ORDER BY customer_name NULLS LAST, customer_id
"""

AFFECTED_CUSTOMER_NEAREST_STORE_SQL = f"""
WITH {_AFFECTED_CTE}
SELECT CAST(customer_id AS BIGINT) AS customer_id, customer_name,
       CASE WHEN chicago_m IS NULL OR gary_m IS NULL THEN NULL
            WHEN chicago_m <= gary_m THEN 'chicago' ELSE 'gary' END AS nearer_store,
       CAST(round(least(chicago_m, gary_m) / 1609) AS BIGINT) AS nearer_store_miles
FROM measured
"""

ACTIVE_PREFERENCE_COUNTS_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(count(*) AS BIGINT) AS food_pref_count
FROM customer_survey WHERE is_active GROUP BY customer_id
"""

SUPPLIER_COVERAGE_BY_STATE_SQL = f"""
WITH {_NEAREST_CTE},
report AS (
  SELECT n.customer_id, upper(trim(g.customer_state_abbr, ' ')) AS state,
         CAST(round(n.distance_m / 1609) AS BIGINT) AS miles
  FROM nearest n JOIN geocoded g ON g.customer_id = n.customer_id
)
SELECT state, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE miles IS NULL OR miles > 250) AS BIGINT) AS far_customers,
       round(avg(miles), 6) AS avg_miles, max(miles) AS max_miles
FROM report GROUP BY state
"""

ADDRESS_MATCHES_SQL = f"""
WITH {_MATCHES_CTE}
SELECT CAST(customer_id AS BIGINT) AS customer_id, customer_city, customer_state, lat, "long" FROM matches
"""

AFFECTED_CUSTOMER_DISTANCES_WEIGHTED_SQL = f"""
WITH kept AS (
  SELECT a.customer_id, a.customer_city, a.customer_state, c.lat, c."long"
  FROM customer_address a JOIN us_cities c
    ON lower(trim(c.city_name, ' ')) = lower(trim(a.customer_city, ' '))
   AND upper(trim(c.state_abbr, ' ')) = upper(trim(a.customer_state, ' '))
  WHERE {_AREA_SQL}
),
prefs AS (SELECT customer_id, count(*) AS n FROM customer_survey WHERE is_active GROUP BY customer_id),
chicago AS (SELECT lat, "long" FROM us_cities WHERE city_name = 'CHICAGO' AND state_abbr = 'IL'),
gary AS (SELECT lat, "long" FROM us_cities WHERE city_name = 'GARY' AND state_abbr = 'IN'),
multiplied AS (
  SELECT k1.customer_id, d.first_name || ' ' || d.last_name AS customer_name, k1.customer_city,
         k1.customer_state, p.n AS food_pref_count,
         CAST(round({_haversine_sql('k1."long"', 'k1.lat', 'c."long"', 'c.lat')} / 1609) AS BIGINT)
           AS chicago_store_distance_miles,
         CAST(round({_haversine_sql('k1."long"', 'k1.lat', 'y."long"', 'y.lat')} / 1609) AS BIGINT)
           AS gary_store_distance_miles
  FROM kept k1 JOIN kept k2 ON k2.customer_id = k1.customer_id
  JOIN customer_data d ON d.customer_id = k1.customer_id
  JOIN prefs p ON p.customer_id = k1.customer_id
  CROSS JOIN chicago c CROSS JOIN gary y
)
SELECT CAST(customer_id AS BIGINT) AS customer_id, customer_name, customer_city, customer_state,
       CAST(food_pref_count AS BIGINT) AS food_pref_count, chicago_store_distance_miles,
       gary_store_distance_miles, CAST(count(*) AS BIGINT) AS copies
FROM multiplied GROUP BY ALL
"""
