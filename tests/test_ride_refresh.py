"""Refreshing the daily fact, the ride history and the agency dimension against plain rebuilds and made-up rides."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

from spendmart.contracts import RIDE_NAMES, RIDE_SCHEMA
from spendmart.operators import tables as TB
from spendmart.plans import agencies as A
from spendmart.plans import ride_refresh as RR
from spendmart.plans import rides as R
from spendmart.session import new_run_dir
from tests.compare import bag
from tests.test_stars import _ride


def table(spark, rows):
    return spark.createDataFrame([tuple(r[n] for n in RIDE_NAMES) for r in rows], RIDE_SCHEMA)


def test_only_days_that_differ_are_written(spark):
    # Made-up rides on four days; one is billed anew, one moves to another day, one appears.
    ride = lambda n, day, fare="5.00": _ride("DF", n, "A", "10:00:00", None, "10:10:00", "10:20:00", "2.00", fare, None) | {"data_inicio": day and dt.datetime(2022, 3, day, 9)}
    before = table(spark, [ride(1, 1), ride(2, 2), ride(3, 3), ride(4, None)])
    after = table(spark, [ride(1, 1, "6.00"), ride(2, 4), ride(3, 3), ride(4, None), ride(5, None)])
    root = new_run_dir(spark, "test-refresh")
    RR.publish_daily_rides(spark, before, root)
    touched = spark.createDataFrame([("DF", n) for n in (1, 2, 3, 5)], "base_origem string, qru_corrida long")
    got = {r["date"] and r["date"].day: (r["change"], r["rides_before"], r["rides_after"]) for r in RR.refresh_daily_rides(spark, before, after, touched, root).collect()}
    assert got == {1: ("changed", 1, 1), 2: ("removed", 1, None), 4: ("added", None, 1), None: ("changed", 1, 2)}
    parts = {r["date"] and r["date"].day: r["version"] for r in TB.read_table(spark, RR.daily_path(root), "parts").where("row_count > 0").collect()}
    assert parts == {1: "v00000002", 3: "v00000001", 4: "v00000002", None: "v00000002"}
    assert bag(RR.read_daily_rides(spark, root).collect()) == bag(R.fact_latest_rides(R.latest_rides(after)).collect())
    assert RR.publish_daily_rides(spark, after, root).collect() == []


def test_agencies_whatever_the_spelling(spark):
    names = ["Saúde", "SAUDE ", "saúde", "saúde", " Saúde", "Sa ude", None, "", "  ", "É", "e", "E", "Çá", "ca"]
    rows = [_ride("DF", i, n, f"10:00:{i:02}", None, None, None, "0", "0", None) for i, n in enumerate(names)]
    rows.append(rows[5] | {"data_abertura": None})
    got = {r["name"]: (r["spellings"], r["first_requested_at"]) for r in A.dim_agencies(A.agency_spellings(table(spark, rows))).collect()}
    bare = lambda n: "".join(c for c in unicodedata.normalize("NFD", n.strip()) if not unicodedata.combining(c)).lower()
    groups = defaultdict(list)
    for r in rows:
        groups[bare(r["nome_orgao"] or "")].append(r)
    expected = {}
    for own in groups.values():
        counts = Counter((r["nome_orgao"] or "").strip() for r in own)
        name = min(counts, key=lambda n: (-counts[n], n))
        times = [r["data_abertura"] for r in own if r["data_abertura"]]
        expected[name] = (len({r["nome_orgao"] for r in own} - {None}), min(times))
    assert got == expected
