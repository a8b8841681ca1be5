"""Hand-built cases for the place reports; all rows are made up for the tests."""

import pytest

from pantry.plans import places

CITY = "city_name string, state_abbr string, lat double, long double"
ADDR = "customer_id long, customer_city string, customer_state string"
CUST = "customer_id long, first_name string, last_name string, email string"
SUPP = "supplier_id long, supplier_name string, supplier_city string, supplier_state string"
SURV = "customer_id long, tag_id long, is_active boolean"


@pytest.fixture
def cities(spark):
    return spark.createDataFrame([
        ("CHICAGO", "IL", 41.88, -87.63), ("GARY", "IN", 41.59, -87.35),
        ("SPRINGFIELD", "IL", 39.78, -89.65), ("PEORIA", "IL", 40.69, -89.59),
        ("GEORGETOWN", "KY", 38.21, -84.56), ("GEORGETOWN", "KY", 38.27, -84.51),
        ("NOWHERE", "KS", None, None), ("ARLINGTON", "TX", 32.74, -97.11),
    ], CITY)


def test_equidistant_suppliers_go_to_lower_id(spark, cities):
    suppliers = spark.createDataFrame([(7, "B", "peoria", "IL"), (3, "A", "peoria", "IL")], SUPP)
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x")], CUST)
    addresses = spark.createDataFrame([(1, "springfield", "il")], ADDR)
    row = places.nearest_supplier(cities, addresses, customers, suppliers).collect()[0]
    assert (row.supplier_id, row.supplier_name) == (3, "A")


def test_padded_supplier_city_never_competes(spark, cities):
    suppliers = spark.createDataFrame([(1, "Near", " springfield", "IL"), (2, "Far", "chicago", "IL")], SUPP)
    assert [r.supplier_id for r in places.unlocated_suppliers(suppliers, cities).collect()] == [1]
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x")], CUST)
    addresses = spark.createDataFrame([(1, "Springfield ", "IL")], ADDR)
    row = places.nearest_supplier(cities, addresses, customers, suppliers).collect()[0]
    assert row.supplier_id == 2
    # Springfield to Chicago: 288,790.0 m by an independent haversine, / 1609 = 179.48.
    assert row.miles_from_customer == 179


def test_two_valid_addresses_give_one_row_from_lower_latitude(spark, cities):
    addresses = spark.createDataFrame([(1, "chicago", "IL"), (1, "Springfield", "IL"), (1, "Springfield", "IL"),
                                       (1, "Springfield\t", "IL")], ADDR)
    rows = places.geocode_addresses(addresses, cities).collect()
    assert len(rows) == 1 and rows[0].lat == 39.78
    checked = {(r.customer_city, r.reason) for r in places.validate_addresses(addresses, cities).collect()}
    assert ("Springfield\t", "unknown_place") in checked


def test_customer_without_coordinates_gets_lowest_supplier_and_no_miles(spark, cities):
    suppliers = spark.createDataFrame([(5, "E", "chicago", "IL"), (4, "D", "gary", "IN")], SUPP)
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x")], CUST)
    addresses = spark.createDataFrame([(1, "Nowhere", "KS")], ADDR)
    row = places.nearest_supplier(cities, addresses, customers, suppliers).collect()[0]
    assert (row.supplier_id, row.miles_from_customer) == (4, None)


def test_missing_store_empties_store_reports(spark, cities):
    addresses = spark.createDataFrame([(1, "Georgetown", "KY")], ADDR)
    customers = spark.createDataFrame([(1, "Ann", None, "a@x")], CUST)
    survey = spark.createDataFrame([(1, 3, True)], SURV)
    no_gary = cities.where("city_name != 'GARY'")
    assert places.store_distances(addresses, no_gary).count() == 0
    assert places.affected_customer_distances_dedup(no_gary, addresses, customers, survey).count() == 0


def test_affected_customer_dedup_and_nearer_store(spark, cities):
    addresses = spark.createDataFrame([
        (1, "Georgetown", "KY"), (1, "GEORGETOWN ", "KY"), (2, "North Arlington", "TX"),
        (3, "georgetown", "ky"), (4, "Arlington", "TX")], ADDR)
    customers = spark.createDataFrame([(1, "Ann", None, "a@x"), (2, "Bo", "Yu", "b@x"),
                                       (3, "Cy", "Ng", "c@x"), (4, "Di", "Oh", "d@x")], CUST)
    survey = spark.createDataFrame([(1, 3, True), (1, 3, True), (1, 4, False), (2, 1, True), (4, 1, True)], SURV)
    rows = {r.customer_id: r for r in
            places.affected_customer_distances_dedup(cities, addresses, customers, survey).collect()}
    # 2's town contains "arlington" but has no gazetteer row; 3's raw state is lower case.
    assert set(rows) == {1, 4}
    assert rows[1].customer_name is None and rows[1].food_pref_count == 2
    # Both typed forms match the same two rows; the tie goes to the smaller text ("E" < "e").
    assert rows[1].customer_city == "GEORGETOWN "
    assert rows[1].gary_store_distance_miles < rows[1].chicago_store_distance_miles
    nearer = {r.customer_id: r.nearer_store for r in
              places.affected_customer_nearest_store(cities, addresses, customers, survey).collect()}
    assert nearer == {1: "gary", 4: "gary"}
