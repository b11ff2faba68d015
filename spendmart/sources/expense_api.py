"""A parallel reader for the offset-paginated expense API.

``PagedExpenseSource`` is a Python data source with one input partition per
(organisation, year, month).  Each partition walks its own pages: offset 0 first,
then offset = items read so far, until a page says ``hasMore`` is false.  A request that
fails, by its status or on the network, is tried up to ``max_attempts`` times.  Every
request gives one row, written as it is answered, so a load that can't be read shows up too.

The page fetcher is pluggable: ``make_fetcher`` returns a callable
``fetch(organizacao, ano, mes, offset) -> (status_code, body)``, with no status when the
network failed; it raises ``PageUnavailable`` when trying again is of no use.  The default
fetcher calls the HTTP API named by the ``url`` option.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from spendmart.contracts import LOAD_KEY
from spendmart.session import new_run_dir, ship_package, stage
from spendmart.sources.expense_pages import flatten, load_status, successful_pages, walk

# One row per request, in the fetched-pages table's layout.
ATTEMPTS_SCHEMA = (
    "organizacao string, ano int, mes int, page_offset bigint, attempt int, fetched_at timestamp, "
    "status_code int, body string"
)
Fetch = Callable[[str, int, int, int], tuple[int | None, str | None]]


class PageUnavailable(RuntimeError):
    """A page cannot be fetched, however often it is asked for."""


class LoadPartition(InputPartition):
    def __init__(self, organizacao: str, ano: int, mes: int):
        super().__init__((organizacao, ano, mes))
        self.organizacao, self.ano, self.mes = organizacao, ano, mes


def http_fetcher(url: str, timeout: float = 60.0) -> Fetch:
    """Fetch one page over HTTP GET with the API's query parameters."""
    import http.client
    import urllib.error
    import urllib.parse
    import urllib.request

    def fetch(organizacao: str, ano: int, mes: int, offset: int) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({"organizacao": organizacao, "ano": ano, "mes": mes, "offset": offset})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (OSError, http.client.HTTPException):  # no connection, a time-out or a body cut short
            return None, None

    return fetch


class PagedExpenseReader(DataSourceReader):
    def __init__(self, options: dict[str, str], make_fetcher: Callable[[dict[str, str]], Fetch]):
        self.options = options
        self.make_fetcher = make_fetcher
        self.loads = json.loads(options["loads"])
        self.max_attempts = int(options.get("max_attempts", "5"))
        self.backoff = float(options.get("backoff_seconds", "0"))

    def partitions(self) -> list[InputPartition]:
        return [LoadPartition(o, int(a), int(m)) for o, a, m in self.loads]

    def _page(self, body: str | None) -> dict | None:
        """The page in this body, if it is one."""
        try:
            page = json.loads(body or "")
        except ValueError:
            return None
        whole = isinstance(page, dict) and isinstance(page.get("items"), list) and isinstance(page.get("hasMore"), bool)
        return page if whole else None

    def read(self, partition: LoadPartition) -> Iterator[tuple]:
        """Every request of the walk as (load, offset, attempt, fetched_at, status, body)."""
        fetch, p, offset = self.make_fetcher(self.options), partition, 0
        while True:
            for attempt in range(1, self.max_attempts + 1):
                fetched_at = datetime.now(timezone.utc)
                try:
                    status, body = fetch(p.organizacao, p.ano, p.mes, offset)
                except PageUnavailable:
                    yield (p.organizacao, p.ano, p.mes, offset, attempt, fetched_at, None, None)
                    return
                yield (p.organizacao, p.ano, p.mes, offset, attempt, fetched_at, status, body)
                page = self._page(body) if status == 200 else None
                if page:
                    break
                time.sleep(self.backoff * attempt)
            if not page or not page["hasMore"] or not page["items"]:
                return
            offset += len(page["items"])


class PagedExpenseSource(DataSource):
    """Data source ``paged_expenses``: options ``loads`` (JSON list of [org, year, month]) and ``url``."""

    @classmethod
    def name(cls) -> str:
        return "paged_expenses"

    def schema(self) -> str:
        return ATTEMPTS_SCHEMA

    def make_fetcher(self, options: dict[str, str]) -> Fetch:
        return http_fetcher(options["url"])

    def reader(self, schema) -> DataSourceReader:
        return PagedExpenseReader(self.options, self.make_fetcher)


def fetch_expense_pages(
    spark: SparkSession, loads: list[tuple[str, int, int]], source: type[DataSource] = PagedExpenseSource, **options: str
) -> DataFrame:
    """Fetch every request of each load's walk, as rows of the fetched-pages table.

    The result feeds the expense loading pipeline (``plans.pipelines``) exactly as a
    stored table of fetched pages does; land it first so a rerun does not refetch.
    """
    import spendmart

    ship_package(spark, spendmart)
    if source.__module__.split(".")[0] != "spendmart":
        ship_package(spark, __import__(source.__module__.split(".")[0]))
    spark.dataSource.register(source)
    return (
        spark.read.format(source.name())
        .option("loads", json.dumps([[o, int(a), int(m)] for o, a, m in loads]))
        .options(**options)
        .load()
    )


def read_expense_api(
    spark: SparkSession, loads: list[tuple[str, int, int]], source: type[DataSource] = PagedExpenseSource, **options: str
) -> tuple[DataFrame, DataFrame]:
    """(items of every fully read load, failed loads with the offset where paging failed).

    The requests are made once and stored; both results are read from there.
    """
    run = new_run_dir(spark, "expense-api")
    attempts = stage(spark, fetch_expense_pages(spark, loads, source, **options), run, "requests")
    pages = stage(spark, successful_pages(attempts), run, "pages")
    read = walk(pages)
    status = load_status(attempts, read)
    failed = status.where("NOT complete").select(*LOAD_KEY, F.col("missing_offset").alias("failed_offset"))
    items = flatten(read).select(*LOAD_KEY, "page_offset", "item_index", "item")
    return items.join(failed, LOAD_KEY, "left_anti"), failed
