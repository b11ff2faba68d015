"""Odd fares, flows between cities and restated spend: reference SQL, and cases worked by hand or by brute force."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from spendmart.jobs import insights as J
from spendmart.operators.nearest import nearest_places
from spendmart.operators.ranks import medians
from spendmart.plans.restated_spend import units_above
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [("unusual_fares", J.UNUSUAL_FARES_SQL), ("ride_flows", J.RIDE_FLOWS_SQL), ("restated_unit_spend", J.RESTATED_UNIT_SPEND_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    tables = data_dir(scale)
    result = getattr(J, name)(spark, tables)
    assert_same(result, tables, sql)
    assert result.count() > 0


def test_medians_of_uneven_groups(spark, tmp_path):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, rng.randint(0, 9), rng.randint(0, 10**6)])) for g in [None, *["hot"] * 900, *"aabbbcdddd"] for _ in range(3)]
    expected = {g: statistics.median(v for k, v in rows if k == g and v is not None) for g, v in rows if v is not None}
    got = medians(spark.createDataFrame(rows, "g string, value long"), ["g"], str(tmp_path)).collect()
    assert {r["g"]: r["median"] for r in got} == expected
    assert len(got) == len(expected)


def metres(a, b):
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nearest_places_all_over_the_globe(spark):
    """Points at the poles, on both sides of the date line, on a place and exactly between two."""
    rng = random.Random(4)
    anywhere = lambda: (round(rng.uniform(-90, 90), 2), round(rng.uniform(-180, 180), 2))
    places = [*(anywhere() for _ in range(150)), (10.0, 180.0), (10.0, -180.0), (0.0, 1.0), (0.0, 3.0), (90.0, 5.0), (90.0, -5.0)]
    points = [*(anywhere() for _ in range(200)), (10.0, 179.99), (10.0, -179.99), (0.0, 2.0), (90.0, 0.0), (-90.0, 7.0), places[0]]
    schema = "latitude double, longitude double"
    got = nearest_places(spark.createDataFrame(points * 2, schema), spark.createDataFrame(places, schema)).collect()
    assert len(got) == len(set(points))
    for r in got:
        every = {p: metres((r["latitude"], r["longitude"]), p) for p in places}
        assert (r["near_latitude"], r["near_longitude"]) == min(p for p, m in every.items() if m < min(every.values()) + 1)
    assert nearest_places(spark.createDataFrame(points, schema), spark.createDataFrame([], schema)).collect() == []


def test_units_above_with_a_long_chain_and_a_circle(spark, tmp_path):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(9)]
    circle = [("x", "y"), ("y", "z"), ("z", "x"), ("below", "x")]
    pairs = {tuple(r) for r in units_above(spark.createDataFrame([*chain, *circle], "unit string, above string"), str(tmp_path)).collect()}
    expected = {(f"c{i}", f"c{j}") for i in range(10) for j in range(i + 1, 10)}
    assert pairs == expected | {(a, b) for a in ["x", "y", "z", "below"] for b in "xyz" if a != b}
