"""The outward search for the nearest branch against a comparison with every branch."""

import math
import random

from leadforge.operators.geo import nearest_branch_by_zip


def miles(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))


def test_equals_a_full_comparison_with_ties_poles_and_the_date_line(spark):
    chance = random.Random(2)
    places = {f"{k:05d}": (chance.uniform(25, 48), chance.uniform(-120, -70)) for k in range(150)}
    # Made-up places beside the date line, near a pole, and on the other side of the globe.
    places |= {"90001": (51.0, 179.9), "90002": (51.0, -179.8), "90003": (51.0, 170.0), "90004": (89.9, 10.0), "90005": (-40.0, 95.0)}
    centroids = spark.createDataFrame([(z, *p) for z, p in places.items()], "zip string, lat double, lon double")
    zips = spark.createDataFrame([(z,) for z in [*places, "00001", "77777"]] + [(None,)], "zip string")
    for homes in (["00003", "00050", "00003", "90002"], ["00007"], ["77777"], []):
        branches = list(enumerate(homes))
        known = [(b, places[z]) for b, z in branches if z in places]
        expected = {z: min((round(miles(p, at), 6), b) for b, at in known) for z, p in places.items() if known}
        found = nearest_branch_by_zip(zips, spark.createDataFrame(branches, "branch_id long, zip string"), centroids).collect()
        assert len(found) == len(expected)
        assert {r.zip: (round(r.miles, 6), r.branch_id) for r in found} == expected
