"""The agency dimension: one row per agency, however its name is spelled."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bare_name(name: str) -> str:
    """A name without accents and case: what all spellings of it have in common."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return "".join(c for c in folded if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(T.StructType().add("name", "string").add("bare", "string"))
def names(stored: pd.Series) -> pd.DataFrame:
    trimmed = stored.fillna("").str.strip()
    return pd.DataFrame({"name": trimmed, "bare": trimmed.map(bare_name)})


def agency_spellings(raw: DataFrame) -> DataFrame:
    """One row per stored value of ``nome_orgao``: rows, first and last request, and the ``name`` and ``bare`` name it gives.

    Rows are counted before any name is looked at, so Python sees each spelling once.
    """
    stored = raw.groupBy("nome_orgao").agg(F.count("*").alias("n"), F.min("data_abertura").alias("first_at"), F.max("data_abertura").alias("last_at"))
    return stored.withColumn("_names", names("nome_orgao")).select("nome_orgao", "n", "first_at", "last_at", "_names.*")


def dim_agencies(spellings: DataFrame) -> DataFrame:
    """``bare`` and the dimension's columns, from ``agency_spellings``.

    An agency is called as it is on most rows (ties: the smallest name by code point).  Missing and blank names are
    one agency without a name.
    """
    by_name = spellings.groupBy("bare", "name").agg(F.sum("n").alias("n"), F.count("nome_orgao").alias("spellings"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return by_name.groupBy("bare").agg(
        F.min(F.struct(-F.col("n"), "name"))["name"].alias("name"), F.sum("spellings").alias("spellings"),
        F.min("first_at").alias("first_requested_at"), F.max("last_at").alias("last_requested_at"),
    )
