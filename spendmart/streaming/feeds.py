"""Streaming ingestion of both feeds with restartable, exactly-once table updates.

Each stream reads new input files with Spark's file source and hands every
micro-batch to ``foreachBatch``, which runs the same batch pipeline as the daily
jobs.  Exactly-once comes from two records kept on shared storage: the stream's
checkpoint (which files were consumed) and the ledger published with every version
of the raw table (which archives or loads were applied).  A micro-batch replayed
after a crash finds its archives or loads in the ledger and applies nothing twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

import spendmart
from spendmart.contracts import LOAD_KEY
from spendmart.operators import tables as TB
from spendmart.plans import expense_ingest as EI
from spendmart.plans import pipelines as PL
from spendmart.session import ship_package, stage
from spendmart.sources import expense_pages as P

LINES_SCHEMA = "archive string, delivery_date date, member string, line_no bigint, line string"
PAGES_SCHEMA = (
    "organizacao string, ano int, mes int, page_offset bigint, attempt int, fetched_at timestamp, "
    "status_code int, body string"
)


def _files(spark: SparkSession, schema: str, folder: str, glob: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def ride_feed_stream(
    spark: SparkSession,
    folder: str,
    target: DataFrame,
    root: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply ride delivery lines arriving as files under ``folder``; returns the raw ride table.

    Archives are expected whole within a micro-batch.  Within a batch they apply in
    delivery order; archives already in the ledger are skipped.  The stream runs
    until the files present are consumed (``availableNow``) and can be started again
    on the same ``root`` to pick up new files.
    """
    path = f"{root}/raw_rides"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if TB.table_exists(session, path):
            batch = batch.join(TB.read_table(session, path, "ledger"), "archive", "left_anti")
        if batch.isEmpty():
            return
        PL.ingest_rides(session, batch, target, root)

    query = (
        _files(spark, LINES_SCHEMA, folder, glob, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoints/ride_feed")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return TB.read_table(spark, path) if TB.table_exists(spark, path) else target


def follow_pages(pages: dict[int, list], path: list[int], news: list[list]) -> int | None:
    """Take newly fetched pages in order until the load is complete; returns when that was, or None.

    ``pages`` holds the latest attempt seen at each offset, as [fetched, offset, attempt, has_more, item_count, file],
    and ``path`` the offsets read so far from offset 0 on, ending with the first one that is missing.
    """
    for page in news:
        _, offset, attempt, *_ = page
        if offset in pages and pages[offset][2] > attempt:
            continue
        pages[offset] = page
        if offset in path:
            del path[path.index(offset) + 1 :]
        while path[-1] in pages:
            _, at, _, has_more, items, _ = pages[path[-1]]
            if not has_more:
                return page[0]
            if not items:
                break
            path.append(at + items)
    return None


def completed_loads(pages: DataFrame) -> DataFrame:
    """A stream of fetched ``pages`` -> the pages that each load is made of, once it has them all.

    Only page headers are kept as state, per load.  They are taken in the order of their fetching, so the result doesn't
    depend on how the stream is cut into batches.  Pages fetched after a load was complete don't change it.
    """
    ship_package(pages.sparkSession, spendmart)
    header = ["fetched", "page_offset", "attempt", "has_more", "item_count", "file"]
    columns = [*LOAD_KEY, "completed", "page_offset", "attempt", "file"]

    def follow(load: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = state.get[0] if state.exists else '{"pages": [], "path": [0]}'
        news = [row for batch in batches for row in batch[header].to_numpy(object).tolist()]
        if held == "":  # the load was complete before
            return
        held = json.loads(held)
        pages, path = {p[1]: p for p in held["pages"]}, held["path"]
        completed = follow_pages(pages, path, sorted(news, key=lambda p: p[:3]))
        if completed is None:
            state.update((json.dumps({"pages": list(pages.values()), "path": path}),))
            return
        state.update(("",))
        yield pd.DataFrame([(*load, completed, at, pages[at][2], pages[at][5]) for at in path], columns=columns)

    return (
        P.readable_pages(pages)
        .select(*LOAD_KEY, F.coalesce(F.unix_micros("fetched_at"), F.lit(0)).alias("fetched"), *header[1:])
        .groupBy(*LOAD_KEY)
        .applyInPandasWithState(
            follow,
            "organizacao string, ano int, mes int, completed long, page_offset long, attempt int, file string",
            "held string",
            "append",
            "NoTimeout",
        )
    )


def expense_pages_stream(
    spark: SparkSession,
    folder: str,
    target: DataFrame,
    root: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply expense loads as their paging completes in a stream of fetched pages.

    A load is made of the latest successful attempts seen when it first has every page; loads are applied
    in the order they complete, and one that never completes is never applied.  Bodies stay in the
    files they came in: only files that hold a page of a complete load are read again.
    """
    path = f"{root}/raw_expenses"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        chosen = stage(session, batch, root, "stream-pages")
        files = [r["file"] for r in chosen.select("file").distinct().toLocalIterator()]
        if not files:
            return
        pages = session.read.schema(PAGES_SCHEMA).parquet(*files).join(chosen, [*LOAD_KEY, "page_offset", "attempt"], "left_semi")
        order = chosen.select(*LOAD_KEY, F.struct("completed", "ano", "mes", "organizacao").alias(EI.LOAD_ORDER)).distinct()
        PL.run_expense_loads(session, pages, target, root, order=order)

    files = _files(spark, PAGES_SCHEMA, folder, glob, files_per_batch).select("*", F.col("_metadata.file_path").alias("file"))
    query = (
        completed_loads(files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoints/expense_pages")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return PL.read_raw_expenses(spark, path) if TB.table_exists(spark, path) else target
