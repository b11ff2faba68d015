"""From zip archives to a raw ride table, in one load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.contracts import RIDE_BUDGET, RIDE_MEMBER, RIDE_NAMES, RIDE_SCHEMA
from spendmart.operators import tables as TB
from spendmart.operators.quality import require_rows
from spendmart.plans import ride_ingest as RI
from spendmart.session import stage
from spendmart.sources.landing import keep_rejects, land_csv_snapshots
from spendmart.sources.zip_records import read_zip_records


class LoadRefused(RuntimeError):
    """A load had too many bad records, and nothing of it was stored."""


def load_ride_archives(
    spark: SparkSession, folder: str, root: str, encodings: Mapping[str, str] | None = None, member: str = RIDE_MEMBER, max_errors: int = RIDE_BUDGET
) -> DataFrame:
    """Start the raw ride table under ``root`` with the records of all archives in ``folder``.

    The archives are one load: ``max_errors`` bad records over all of them refuse it.  Bad records are kept in
    ``quarantine/rides`` with a reason, also those of a refused load.  Good ones are landed as CSV snapshots and
    published with a report per archive, in which archives without the member have ``has_member`` false.
    Later deliveries can be applied to the same ``root``.
    """
    path = f"{root}/raw_rides"
    if TB.table_exists(spark, path):
        raise ValueError(f"{path} exists; a full load starts a new table")
    lines = stage(spark, read_zip_records(spark, folder, member, encodings), root, "ride-lines")
    require_rows(lines, folder)
    records = stage(spark, RI.typed_records(lines, member), root, "ride-records")
    report = stage(spark, RI.budget(lines, records, member, max_errors), root, "ride-budget")
    keep_rejects(RI.rejects(records), f"{root}/quarantine/rides", ("archive",))
    rejected = report.agg(F.sum("rejected")).first()[0] or 0
    if rejected >= max_errors:
        raise LoadRefused(f"{rejected} bad ride records in {folder}; fewer than {max_errors} are allowed")
    batch = RI.loadable_batch(records, report)
    land_csv_snapshots(batch.select("archive", *RIDE_NAMES), f"{root}/landing/rides")
    deliveries = RI.delivery_report(spark.createDataFrame([], RIDE_SCHEMA), batch, report)
    TB.publish_tables(spark, path, {"data": batch.select(*RIDE_NAMES), "deliveries": deliveries, "ledger": report.select("archive")})
    return TB.read_table(spark, path)
