"""Ride profiles, dimensions and facts against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from spendmart.jobs import ride_star as J
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("positive_distance_rides", J.POSITIVE_DISTANCE_RIDES_SQL),
    ("ride_surrogate_keys", J.RIDE_SURROGATE_KEYS_SQL),
    ("ride_minutes", J.RIDE_MINUTES_SQL),
    ("distinct_ride_timestamps", J.DISTINCT_RIDE_TIMESTAMPS_SQL),
    ("upper_agency_names", J.UPPER_AGENCY_NAMES_SQL),
    ("raw_ride_duplicates", J.RAW_RIDE_DUPLICATES_SQL),
    ("distinct_ride_rows", J.DISTINCT_RIDE_ROWS_SQL),
    ("dim_requests", J.DIM_REQUESTS_SQL),
    ("dim_requests_corrected", J.DIM_REQUESTS_CORRECTED_SQL),
    ("dim_rides", J.DIM_RIDES_SQL),
    ("dim_dates", J.DIM_DATES_SQL),
    ("dim_dates_corrected", J.DIM_DATES_CORRECTED_SQL),
    ("join_rides_requests", J.JOIN_RIDES_REQUESTS_SQL),
    ("fact_daily_rides", J.FACT_DAILY_RIDES_SQL),
    ("fact_daily_rides_corrected", J.FACT_DAILY_RIDES_CORRECTED_SQL),
    ("monthly_agency_rides", J.MONTHLY_AGENCY_RIDES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    tables = data_dir(scale)
    assert_same(getattr(J, name)(spark, tables), tables, sql)
