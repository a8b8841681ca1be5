"""Grid nearest-site search against a brute-force comparison (made-up coordinates)."""

import math
import random

import pytest

from pantry.operators.nearest import nearest_site

R = 6371008.8


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * R * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("n_sites", [3, 2500])
def test_matches_brute_force(spark, n_sites):
    rng = random.Random(n_sites)
    # Sites clustered in a small region, plus a few far away; points anywhere,
    # including the antipode of the cluster and exact site locations.
    sites = [(i, -90 + rng.random() * 3, 40 + rng.random() * 2) for i in range(n_sites)]
    sites += [(n_sites + 1, 120.0, -30.0), (n_sites + 2, 120.0, -30.0), (n_sites + 3, None, 10.0)]
    points = [(-180 + rng.random() * 360, -85 + rng.random() * 170) for _ in range(300)]
    points += [(90.0, -41.0), (sites[0][1], sites[0][2]), (120.0, -30.0)]
    site_df = spark.createDataFrame(sites, "site_id long, long double, lat double")
    point_df = spark.createDataFrame(points, "long double, lat double")
    got = {(r.long, r.lat): (r.site_id, r.distance_m) for r in nearest_site(point_df, site_df, "site_id").collect()}
    located = [s for s in sites if s[1] is not None]
    assert len(got) == len(set(points))
    for lon, lat in set(points):
        best = min(located, key=lambda s: (_haversine(lon, lat, s[1], s[2]), s[0]))
        site_id, dist = got[(lon, lat)]
        assert dist == pytest.approx(_haversine(lon, lat, best[1], best[2]), abs=1e-6)
        if site_id != best[0]:
            # Only an exact tie in distance may pick another site, and then the lower id wins.
            other = [s for s in located if s[0] == site_id][0]
            assert _haversine(lon, lat, other[1], other[2]) == pytest.approx(dist, abs=1e-6)
    assert got[(120.0, -30.0)][0] == n_sites + 1
