"""The ride feed: daily zip archives holding ``corridas.csv``.

The archives arrive either as a table of text lines (archive, delivery_date,
member, line_no, line) or as real zip files.  Both give the same lines; from there
the CSV records are split by position into the 26 raw ride columns.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.contracts import RIDE_MEMBER, RIDE_NAMES
from spendmart.session import ship_package
from spendmart.sources.zip_records import open_archive

# One CSV field: either double-quoted (doubled quotes inside, running to the closing
# quote or the end of the line; text after the closing quote stays in the field), or
# plain text up to the next comma.  A field starts at the line start or after a comma.
# Possessive quantifiers keep the match linear and free of deep backtracking.
CSV_FIELD = r'(?:^|(?<=,))("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?(.*)$'


def split_csv_line(line: Column) -> Column:
    """CSV fields of one line as an array of texts, quotes removed.

    An empty field is '' and an empty line is one empty field.
    """
    raw = F.when(line == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(line, F.lit(CSV_FIELD), 1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).otherwise(f),
    )


def member_lines(lines: DataFrame, member: str = RIDE_MEMBER) -> DataFrame:
    """Lines of the named member (exact, case-sensitive match) in every archive."""
    return lines.where(F.col("member") == F.lit(member)).select("archive", "delivery_date", "line_no", "line")


def archive_catalog(lines: DataFrame, member: str = RIDE_MEMBER) -> DataFrame:
    """One row per archive: delivery_date and whether it holds the named member."""
    return lines.groupBy("archive").agg(
        F.min("delivery_date").alias("delivery_date"),
        F.max(F.col("member") == F.lit(member)).alias("has_member"),
    )


def parse_records(lines: DataFrame, member: str = RIDE_MEMBER, keep: list[str] | None = None) -> DataFrame:
    """Split every non-header line of the member into positional text fields.

    Line 1 of each archive is the header.  ``field_count`` is the number of fields
    found; missing columns are NULL and extra fields are dropped.  The line text and
    any ``keep`` columns are carried along.
    """
    keep = keep or []
    recs = lines.where((F.col("member") == F.lit(member)) & (F.col("line_no") != 1))
    # An exploded array of one isn't repeated in every column that is taken from it, as a plain column would be.
    recs = recs.select("archive", "delivery_date", "line_no", "line", *keep, F.explode(F.array(split_csv_line(F.col("line")))).alias("_fields"))
    return recs.select(
        "archive",
        "delivery_date",
        "line_no",
        "line",
        *keep,
        F.size("_fields").cast("int").alias("field_count"),
        *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(RIDE_NAMES)],
    )


_ZIP_SCHEMA = "archive string, line_no bigint, line string, has_member boolean"


def _zip_lines(member: str, chunk_rows: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                archive = path.rstrip("/").rsplit("/", 1)[-1]
                with open_archive(path) as file, zipfile.ZipFile(file) as zf:
                    if member not in zf.namelist():
                        yield pd.DataFrame({"archive": [archive], "line_no": [None], "line": [None], "has_member": [False]})
                        continue
                    rows, nos = [], []
                    with zf.open(member) as fh:
                        for n, raw in enumerate(fh, start=1):
                            rows.append((raw[:-1] if raw.endswith(b"\n") else raw).decode("utf-8"))
                            nos.append(n)
                            if len(rows) >= chunk_rows:
                                yield pd.DataFrame({"archive": archive, "line_no": nos, "line": rows, "has_member": True})
                                rows, nos = [], []
                    if rows:
                        yield pd.DataFrame({"archive": archive, "line_no": nos, "line": rows, "has_member": True})

    return read


def read_zipped_member(spark: SparkSession, path: str, member: str = RIDE_MEMBER, chunk_rows: int = 50_000) -> DataFrame:
    """Lines of ``member`` in every zip archive under ``path``, read in parallel.

    Archives are opened in place and the member's lines streamed out in chunks, so none is held in memory.  An archive without the member
    yields a single row with ``has_member`` false and NULL line.
    """
    import spendmart

    ship_package(spark, spendmart)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    return files.select("path").repartition(max(1, files.count())).mapInPandas(_zip_lines(member, chunk_rows), _ZIP_SCHEMA)
