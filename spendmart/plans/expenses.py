"""The expense star: cost-centre, path and expense dimensions and the monthly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.contracts import EXPENSE_KEY, LEVEL_CODES, LEVEL_NAMES
from spendmart.functions import hierarchy as H
from spendmart.functions.keys import null_safe_key, surrogate_key
from spendmart.operators.dedup import one_per_key, positive

PATH = H.PATH_COLUMNS


def expense_id() -> F.Column:
    """Expense id as published: situation, nature, month, year and nature again."""
    return surrogate_key("co_situacao_icc", "co_natureza_despesa_deta", "me_referencia", "an_referencia", "co_natureza_despesa_deta")


def path_columns() -> list[F.Column]:
    return [c.alias(n) for c, n in zip(H.fill_levels(LEVEL_CODES), PATH)]


def path_id(prefix: str = "") -> F.Column:
    return surrogate_key(*[F.col(prefix + c) for c in PATH])


def dim_cost_centers(raw: DataFrame) -> DataFrame:
    """Each unit that is the deepest present level of some row, with a name."""
    rows = raw.select(H.leaf_code().alias("id"), H.leaf_name().alias("name"))
    return one_per_key(rows, ["id"])


def cost_center_paths(raw: DataFrame) -> DataFrame:
    """The filled four-level path of every raw row (repeats kept)."""
    return raw.select(*path_columns())


def dim_cost_centers_relationship(raw: DataFrame) -> DataFrame:
    """Distinct filled paths with their hash id."""
    paths = cost_center_paths(raw).distinct()
    return paths.select(path_id().alias("id"), *PATH)


def dim_expenses(raw: DataFrame) -> DataFrame:
    """One positive expense per published id; other rows of that id are dropped."""
    rows = positive(raw, "va_custo").select(
        expense_id().alias("id"),
        F.col("an_referencia").alias("reference_year"),
        F.col("me_referencia").alias("reference_month"),
        H.cost_center().alias("cost_center"),
        F.col("no_esfera_orcamentaria").alias("expense_category"),
        F.col("no_natureza_despesa_deta").alias("expense_detail"),
        F.col("va_custo").alias("expense_value"),
    )
    return one_per_key(rows, ["id"])


def join_expenses_hierarchy(expenses: DataFrame, paths: DataFrame) -> DataFrame:
    """Each expense with every path whose leaf equals its cost centre, or NULL levels.

    The path dimension holds one row per distinct path, which is bounded by the
    number of organisational units rather than by spend rows; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold and
    otherwise keeps a shuffled join, splitting skewed cost centres.
    """
    p = paths.select(F.col("id").alias("path_id"), *PATH)
    joined = expenses.join(p, expenses["cost_center"] == p["fourth_level_cost_center"], "left")
    return joined.select(
        F.col("id").alias("expense_id"),
        "reference_year",
        "reference_month",
        "cost_center",
        "expense_category",
        "expense_detail",
        "expense_value",
        *PATH,
        "path_id",
    )


def fact_monthly_expenses(expenses: DataFrame, paths: DataFrame) -> DataFrame:
    """Monthly spend per path as published: a leaf with two paths counts twice."""
    joined = join_expenses_hierarchy(expenses, paths)
    return joined.groupBy("reference_year", "reference_month", *PATH).agg(
        F.sum("expense_value").cast("decimal(26,2)").alias("total_expense")
    )


def dim_expenses_corrected(raw: DataFrame) -> DataFrame:
    """Positive spend summed per (situation, nature, year, month, path)."""
    rows = positive(raw, "va_custo").select(
        "co_situacao_icc",
        "co_natureza_despesa_deta",
        F.col("an_referencia").alias("reference_year"),
        F.col("me_referencia").alias("reference_month"),
        *path_columns(),
        "va_custo",
    ).withColumn("path_id", path_id())
    keys = ["co_situacao_icc", "co_natureza_despesa_deta", "reference_year", "reference_month", "path_id"]
    grouped = rows.groupBy(*keys).agg(
        F.min("fourth_level_cost_center").alias("cost_center"),
        F.sum("va_custo").cast("decimal(26,2)").alias("expense_value"),
    )
    return grouped.select(null_safe_key(*keys).alias("id"), *keys, "cost_center", "expense_value")


def fact_monthly_expenses_corrected(raw: DataFrame) -> DataFrame:
    """Monthly positive spend on each row's own path; totals add up to all positive spend."""
    rows = positive(raw, "va_custo").select(
        F.col("an_referencia").alias("reference_year"),
        F.col("me_referencia").alias("reference_month"),
        *path_columns(),
        "va_custo",
    )
    return rows.groupBy("reference_year", "reference_month", *PATH).agg(
        F.sum("va_custo").cast("decimal(26,2)").alias("total_expense")
    )


def expense_key_conflicts(raw: DataFrame) -> DataFrame:
    """Expense keys whose positive rows sit under more than one cost centre."""
    rows = positive(raw, "va_custo").select(*EXPENSE_KEY, H.cost_center().alias("cost_center"), "va_custo")
    grouped = rows.groupBy(*EXPENSE_KEY).agg(
        F.count_distinct("cost_center").cast("long").alias("cost_centers"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.sum("va_custo").cast("decimal(26,2)").alias("positive_total"),
    )
    return grouped.where(F.col("cost_centers") > 1)


def leaves_with_many_paths(raw: DataFrame) -> DataFrame:
    """Leaves that sit on more than one distinct path (NULL levels compare equal)."""
    paths = cost_center_paths(raw).distinct()
    counted = paths.groupBy("fourth_level_cost_center").agg(F.count(F.lit(1)).cast("long").alias("paths"))
    return counted.where(F.col("paths") > 1)


def deepest_cost_center(raw: DataFrame) -> DataFrame:
    """Each row's hierarchy with its leaf code, leaf name and cost centre."""
    return raw.select(
        *[c for pair in zip(LEVEL_CODES, LEVEL_NAMES) for c in pair],
        H.leaf_code().alias("leaf_code"),
        H.leaf_name().alias("leaf_name"),
        H.cost_center().alias("cost_center"),
    )


def sentinel_levels(raw: DataFrame) -> DataFrame:
    """The hierarchy with absent levels (code NULL or '-9') read as NULL code and name."""
    cols = []
    for code, name in zip(LEVEL_CODES, LEVEL_NAMES):
        level = code[-3:]
        cols += [H.unless_sentinel(code).alias(f"code_{level}"), H.unless_sentinel(code, name).alias(f"name_{level}")]
    return raw.select(*cols, "me_referencia", "an_referencia", "va_custo")


def expense_surrogate_keys(raw: DataFrame) -> DataFrame:
    return raw.select(*EXPENSE_KEY, expense_id().alias("expense_id"), surrogate_key(*H.fill_levels(LEVEL_CODES)).alias("path_id"))


def monthly_top_unit_spend(raw: DataFrame) -> DataFrame:
    """Positive spend per top-level unit and reference month, with a year-to-date total.

    Rows are summed per (unit, year, month) first; the running total is a window over
    those monthly sums per (unit, year), so each window group holds at most twelve rows.
    """
    monthly = positive(raw, "va_custo").groupBy(
        F.col("co_siorg_n04").alias("top_unit"),
        F.col("an_referencia").alias("reference_year"),
        F.col("me_referencia").alias("reference_month"),
    ).agg(F.sum("va_custo").cast("decimal(26,2)").alias("month_spend"))
    w = Window.partitionBy("top_unit", "reference_year").orderBy("reference_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("year_to_date_spend", F.sum("month_spend").over(w).cast("decimal(26,2)"))


def expense_settlement(raw: DataFrame) -> DataFrame:
    """How much of each reference month's spend was issued after how many months.

    Every row counts, reversals with their sign.  ``lag_months`` is NULL where the issue
    month is unknown, and comes last in the running total.  The windows run over one row
    per reference month and lag.
    """
    month = ["reference_year", "reference_month"]
    lag = (F.col("an_emissao") - F.col("an_referencia")) * 12 + F.col("me_emissao") - F.col("me_referencia")
    lags = raw.groupBy(F.col("an_referencia").alias(month[0]), F.col("me_referencia").alias(month[1]), lag.cast("int").alias("lag_months")).agg(
        F.coalesce(F.sum("va_custo"), F.lit(0)).cast("decimal(26,2)").alias("amount")
    )
    so_far = Window.partitionBy(*month).orderBy(F.asc_nulls_last("lag_months")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("amount").over(Window.partitionBy(*month)).cast("double")
    return lags.withColumn("cumulative_amount", F.sum("amount").over(so_far).cast("decimal(26,2)")).withColumn(
        "settled_share", F.try_divide(F.col("cumulative_amount").cast("double"), total)
    )


def cost_center_history(raw: DataFrame) -> DataFrame:
    """Which unit each cost centre belonged to, and from when to when.

    A month's parent is the one on most of its rows (ties: the smaller code).  Rows that
    skip a level don't tell the parent of the unit below the gap.  The windows run over one
    row per unit and month.
    """
    pairs = F.array(*[
        F.when(H.unless_sentinel(unit).isNotNull() & H.unless_sentinel(parent).isNotNull(), F.struct(F.col(unit).alias("unit"), F.col(parent).alias("parent")))
        for parent, unit in zip(LEVEL_CODES, LEVEL_CODES[1:])
    ])
    months = (
        raw.select(F.make_date("an_referencia", "me_referencia", F.lit(1)).alias("month"), F.explode(pairs).alias("pair"))
        .where("pair IS NOT NULL")
        .groupBy(F.col("pair.unit").alias("cost_center"), "month", F.col("pair.parent").alias("parent"))
        .agg((-F.count("*")).alias("rank"))
        .groupBy("cost_center", "month")
        .agg(F.min(F.struct("rank", "parent"))["parent"].alias("parent_cost_center"))
    )
    by_month = Window.partitionBy("cost_center").orderBy("month")
    moves = months.withColumn("before", F.lag("parent_cost_center").over(by_month)).where("NOT parent_cost_center <=> before")
    return moves.select("cost_center", "parent_cost_center", F.col("month").alias("valid_from"), F.date_sub(F.lead("month").over(by_month), 1).alias("valid_to"))


def distinct_paths(raw: DataFrame) -> DataFrame:
    """Distinct filled paths with an id that differs wherever a level does, missing codes included."""
    return cost_center_paths(raw).distinct().select(null_safe_key(*PATH).alias("id"), *PATH)


def expenses_by_organisation(records: DataFrame) -> DataFrame:
    """Positive spend summed per organisation, situation, nature, reference month and path."""
    columns = ["organizacao", "co_situacao_icc", "co_natureza_despesa_deta", F.col("an_referencia").alias("reference_year"), F.col("me_referencia").alias("reference_month"), *path_columns()]
    summed = positive(records, "va_custo").groupBy(*columns).agg(F.sum("va_custo").cast("decimal(26,2)").alias("expense_value"))
    return summed.withColumn("id", null_safe_key(*summed.columns[:-1]))


def fact_organisation_expenses(expenses: DataFrame) -> DataFrame:
    """Monthly positive spend per organisation and path, from ``expenses_by_organisation``."""
    return expenses.groupBy("organizacao", "reference_year", "reference_month", *PATH).agg(F.sum("expense_value").cast("decimal(26,2)").alias("total_expense"))
