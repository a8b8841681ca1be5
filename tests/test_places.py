import pytest

from pantry.jobs import places as jobs
from pantry.plans import places as plan
from tests.oracle import check_against_sql

CASES = [
    (jobs.duplicate_places, plan.DUPLICATE_PLACES_SQL, False),
    (jobs.validate_customer_addresses, plan.VALIDATE_CUSTOMER_ADDRESSES_SQL, False),
    (jobs.geocode_addresses, plan.GEOCODE_ADDRESSES_SQL, False),
    (jobs.valid_customers, plan.VALID_CUSTOMERS_SQL, False),
    (jobs.supplier_locations, plan.SUPPLIER_LOCATIONS_SQL, False),
    (jobs.unlocated_suppliers, plan.UNLOCATED_SUPPLIERS_SQL, False),
    (jobs.nearest_supplier, plan.NEAREST_SUPPLIER_SQL, True),
    (jobs.nearest_supplier_count, plan.NEAREST_SUPPLIER_COUNT_SQL, False),
    (jobs.supplier_service_areas, plan.SUPPLIER_SERVICE_AREAS_SQL, False),
    (jobs.store_distances, plan.STORE_DISTANCES_SQL, False),
    (jobs.affected_area_addresses, plan.AFFECTED_AREA_ADDRESSES_SQL, False),
    (jobs.affected_customer_distances_dedup, plan.AFFECTED_CUSTOMER_DISTANCES_DEDUP_SQL, True),
    (jobs.affected_customer_nearest_store, plan.AFFECTED_CUSTOMER_NEAREST_STORE_SQL, False),
    (jobs.active_preference_counts, plan.ACTIVE_PREFERENCE_COUNTS_SQL, False),
    (jobs.supplier_coverage_by_state, plan.SUPPLIER_COVERAGE_BY_STATE_SQL, False),
    (jobs.affected_customer_distances_weighted, plan.AFFECTED_CUSTOMER_DISTANCES_WEIGHTED_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql, ordered):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match(spark, data_root, job, sql, ordered):
    import os
    odd = os.path.join(data_root, "odd")
    check_against_sql(job(spark, odd), sql, odd, ordered=ordered)
