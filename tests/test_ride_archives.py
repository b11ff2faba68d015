"""Loading rides from zip archives that the test makes up: encodings, line ends, quotes and damage."""

from __future__ import annotations

import io
import zipfile
import zlib

import pytest

from spendmart.contracts import EXPENSE_SCHEMA, RIDE_NAMES, RIDE_SCHEMA
from spendmart.operators import tables as TB
from spendmart.operators.quality import QualityCheckError
from spendmart.plans import pipelines as PL
from spendmart.plans.ride_archives import LoadRefused, load_ride_archives
from spendmart.session import new_run_dir
from spendmart.sources.landing import read_csv_snapshots
from spendmart.streaming import feeds


def ride(number, text, agency="A"):
    return ",".join(["TAXIGOV", str(number), agency, text, *[""] * 22])


def pack(folder, name, records, encoding="utf-8", member="corridas.csv"):
    folder.mkdir(exist_ok=True)
    with zipfile.ZipFile(folder / name, "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("other.txt", "not read")
        out.writestr(member, "".join(r + "\r\n" for r in [",".join(RIDE_NAMES), *records]).encode(encoding))


def test_load_from_archives(spark, tmp_path):
    source, root = tmp_path / "in", new_run_dir(spark, "archives")
    pack(source, "a.zip", [ride(1, "São"), ride(2, '"two\r\nlines, ""so"""'), ride(2, " x "), "short"], "latin-1")
    pack(source, "b.zip", [ride(3, "Łódź"), ride("x", "no number")])
    pack(source, "c.zip", [ride(4, "unseen")], member="Corridas.csv")
    (source / "d.zip").write_bytes(b"not an archive")
    table = load_ride_archives(spark, str(source), root, {"a.zip": "latin-1"})
    expected = [(1, "São"), (2, " x "), (2, 'two\r\nlines, "so"'), (3, "Łódź")]
    assert sorted((r["qru_corrida"], r["status_corrida"]) for r in table.collect()) == expected
    landed = read_csv_snapshots(spark, f"{root}/landing/rides", line_breaks=True)
    assert sorted((r["qru_corrida"], r["status_corrida"]) for r in landed.collect()) == expected
    report = TB.read_table(spark, f"{root}/raw_rides", "deliveries").select("archive", "has_member", "lines_read", "rejected", "stored")
    assert sorted(map(tuple, report.collect())) == [("a.zip", True, 4, 1, 3), ("b.zip", True, 2, 1, 1), ("c.zip", False, 0, 0, 0), ("d.zip", False, 0, 0, 0)]
    reasons = spark.read.parquet(f"{root}/quarantine/rides").select("archive", "line_no", "reason")
    assert sorted(map(tuple, reasons.collect())) == [("a.zip", 5, "field_count"), ("b.zip", 3, "type:qru_corrida")]
    with pytest.raises(ValueError, match="exists"):
        load_ride_archives(spark, str(source), root)


def flushed_archive(path, pieces, monkeypatch):
    """A member that starts afresh after each piece, as tools that compress in parallel write it."""

    class Flushing:
        def __init__(self):
            self.packer = zlib.compressobj(wbits=-15)

        def compress(self, data):
            return self.packer.compress(data) + self.packer.flush(zlib.Z_FULL_FLUSH)

        def flush(self):
            return self.packer.flush()

    with monkeypatch.context() as patched:
        patched.setattr(zipfile, "_get_compressor", lambda *_: Flushing())
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as out, out.open("corridas.csv", "w") as member:
            for piece in pieces:
                member.write(piece)


def test_bad_records_of_all_archives_count_together(spark, tmp_path):
    source, root = tmp_path / "in", new_run_dir(spark, "archives")
    pack(source, "a.zip", [ride(1, "good"), ride(2, "é"), "short"], "latin-1")
    pack(source, "b.zip", ["short"])
    with pytest.raises(LoadRefused, match="3 bad"):
        load_ride_archives(spark, str(source), root, max_errors=3)
    assert not TB.table_exists(spark, f"{root}/raw_rides")
    reasons = spark.read.parquet(f"{root}/quarantine/rides").select("reason")
    assert sorted(r[0] for r in reasons.collect()) == ["encoding", "field_count", "field_count"]


def test_empty_feeds_are_named(spark, tmp_path):
    root = new_run_dir(spark, "empty-feeds")
    lines, pages = (spark.createDataFrame([], schema) for schema in (feeds.LINES_SCHEMA, feeds.PAGES_SCHEMA))
    with pytest.raises(QualityCheckError, match="ride_feed_lines"):
        PL.ingest_rides(spark, lines, spark.createDataFrame([], RIDE_SCHEMA), root)
    with pytest.raises(QualityCheckError, match="expense_pages"):
        PL.run_expense_loads(spark, pages, spark.createDataFrame([], EXPENSE_SCHEMA), root)
    with pytest.raises(QualityCheckError, match=str(tmp_path)):
        load_ride_archives(spark, str(tmp_path), root)


def test_a_delivery_that_comes_again_is_quarantined_once(spark):
    root, good = new_run_dir(spark, "quarantine"), ride(1, "x")
    texts = ["header", good, "short", good]
    lines = spark.createDataFrame([("a.zip", None, "corridas.csv", i, t) for i, t in enumerate(texts, 1)], feeds.LINES_SCHEMA)
    for _ in range(2):
        PL.ingest_rides(spark, lines, spark.createDataFrame([], RIDE_SCHEMA), root)
    assert [r["line_no"] for r in spark.read.parquet(f"{root}/quarantine/rides").collect()] == [3]
