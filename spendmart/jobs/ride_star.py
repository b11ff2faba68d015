"""Ride jobs: raw-table profiles, the ride dimensions and the daily ride fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.contracts import RIDE_KEY, RIDE_NAMES
from spendmart.functions.time import minutes_between
from spendmart.operators.dedup import positive
from spendmart.plans import rides as R
from spendmart.session import read_input


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "taxi_rides").select(*RIDE_NAMES)


def positive_distance_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ride rows that covered a distance (km_total > 0)."""
    return positive(_raw(spark, tables_dir), "km_total")


def ride_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request and ride ids of every raw ride row, as the dimensions derive them."""
    return _raw(spark, tables_dir).select(*RIDE_KEY, R.request_id().alias("request_id"), R.ride_id().alias("ride_id"))


def ride_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride duration and request-to-approval time in minute boundaries crossed."""
    return _raw(spark, tables_dir).select(
        *RIDE_KEY,
        minutes_between("data_inicio", "data_final").alias("ride_minutes"),
        minutes_between("data_abertura", "data_despacho").alias("approval_minutes"),
    )


def distinct_ride_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the five ride time columns, one NULL kept."""
    return R.distinct_timestamps(_raw(spark, tables_dir))


def upper_agency_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored agency spelling, its upper-cased form and its ride count."""
    return (
        _raw(spark, tables_dir)
        .groupBy("nome_orgao")
        .agg(F.count(F.lit(1)).cast("long").alias("rides"))
        .select("nome_orgao", F.upper("nome_orgao").alias("requested_by"), "rides")
    )


def raw_ride_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ride keys with their row count and number of distinct versions.

    Rows are first counted per distinct full row (spread by the whole row's hash),
    then summed per key, so a hot key is combined map-side in both steps.
    """
    versions = _raw(spark, tables_dir).groupBy(*RIDE_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*RIDE_KEY).agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_versions")
    )
    return per_key.where(F.col("row_count") > 1)


def distinct_ride_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ride table without exact repeated rows."""
    return _raw(spark, tables_dir).distinct()


def dim_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dim_requests(_raw(spark, tables_dir))


def dim_requests_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dim_requests_corrected(_raw(spark, tables_dir))


def dim_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dim_rides(_raw(spark, tables_dir))


def dim_rides_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dim_rides_corrected(_raw(spark, tables_dir))


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dim_dates(_raw(spark, tables_dir))


def dim_dates_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dim_dates(_raw(spark, tables_dir), corrected=True)


def join_rides_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return R.join_rides_requests(R.dim_rides(raw), R.dim_requests(raw))


def fact_daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return R.fact_daily_rides(R.dim_rides(raw), R.dim_requests(raw))


def fact_daily_rides_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return R.fact_daily_rides_corrected(R.dim_rides(raw), R.dim_requests_corrected(raw))


def monthly_agency_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ride count, fare, distance and fare per kilometre per agency."""
    return R.monthly_agency_rides(_raw(spark, tables_dir))


# Reference SQL (DuckDB dialect, over a view named taxi_rides) stating what the
# queries above return.  The survivor of a one-row-per-id group is the row whose
# other columns are smallest in column order with NULL first, as one_per_key keeps.

POSITIVE_DISTANCE_RIDES_SQL = "SELECT * FROM taxi_rides WHERE km_total > 0"

RIDE_SURROGATE_KEYS_SQL = """
SELECT base_origem, qru_corrida,
  sha256(CAST(data_abertura AS VARCHAR) || nome_orgao) AS request_id,
  sha256(CAST(qru_corrida AS VARCHAR) || coalesce(CAST(destino_efetivo_longitude AS VARCHAR), 'UNKNOWN_DESTINATION')) AS ride_id
FROM taxi_rides
"""

RIDE_MINUTES_SQL = """
SELECT base_origem, qru_corrida,
  date_diff('minute', data_inicio, data_final) AS ride_minutes,
  date_diff('minute', data_abertura, data_despacho) AS approval_minutes
FROM taxi_rides
"""

DISTINCT_RIDE_TIMESTAMPS_SQL = """
SELECT DISTINCT ts FROM (
  SELECT data_abertura AS ts FROM taxi_rides UNION ALL SELECT data_despacho FROM taxi_rides
  UNION ALL SELECT data_local_embarque FROM taxi_rides UNION ALL SELECT data_inicio FROM taxi_rides
  UNION ALL SELECT data_final FROM taxi_rides)
"""

UPPER_AGENCY_NAMES_SQL = """
SELECT nome_orgao, upper(nome_orgao) AS requested_by, count(*) AS rides FROM taxi_rides GROUP BY nome_orgao
"""

RAW_RIDE_DUPLICATES_SQL = """
SELECT base_origem, qru_corrida, sum(n) AS row_count, count(*) AS distinct_versions
FROM (SELECT *, count(*) AS n FROM taxi_rides GROUP BY ALL)
GROUP BY base_origem, qru_corrida HAVING sum(n) > 1
"""

DISTINCT_RIDE_ROWS_SQL = "SELECT DISTINCT * FROM taxi_rides"

_REQUEST_ROWS_SQL = """
SELECT sha256(CAST(data_abertura AS VARCHAR) || nome_orgao) AS id, upper(nome_orgao) AS requested_by,
  data_abertura AS requested_at, data_despacho AS approved_at, upper(motivo_corrida) AS reason,
  destino_solicitado_latitude AS requested_dropoff_latitude, destino_solicitado_longitude AS requested_dropoff_longitude,
  conteste_info AS commentary
FROM taxi_rides
"""

DIM_REQUESTS_SQL = f"SELECT DISTINCT * FROM ({_REQUEST_ROWS_SQL})"

DIM_REQUESTS_CORRECTED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_by ASC NULLS FIRST, requested_at ASC NULLS FIRST,
    approved_at ASC NULLS FIRST, reason ASC NULLS FIRST, requested_dropoff_latitude ASC NULLS FIRST,
    requested_dropoff_longitude ASC NULLS FIRST, commentary ASC NULLS FIRST) AS rn
  FROM ({_REQUEST_ROWS_SQL})) WHERE rn = 1
"""

_RIDE_ROWS_SQL = """
SELECT sha256(CAST(qru_corrida AS VARCHAR) || coalesce(CAST(destino_efetivo_longitude AS VARCHAR), 'UNKNOWN_DESTINATION')) AS id,
  sha256(CAST(data_abertura AS VARCHAR) || nome_orgao) AS request_id,
  data_inicio AS started_at, data_final AS ended_at, origem_latitude AS pickup_latitude, origem_longitude AS pickup_longitude,
  destino_efetivo_latitude AS dropoff_latitude, destino_efetivo_longitude AS dropoff_longitude,
  km_total AS distance, valor_corrida AS cost
FROM taxi_rides WHERE km_total > 0
"""

DIM_RIDES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_id ASC NULLS FIRST, started_at ASC NULLS FIRST,
    ended_at ASC NULLS FIRST, pickup_latitude ASC NULLS FIRST, pickup_longitude ASC NULLS FIRST,
    dropoff_latitude ASC NULLS FIRST, dropoff_longitude ASC NULLS FIRST, distance ASC NULLS FIRST, cost ASC NULLS FIRST) AS rn
  FROM ({_RIDE_ROWS_SQL})) WHERE rn = 1
"""


def _dates_sql(days: str) -> str:
    return f"""
SELECT sha256(coalesce(CAST(ts AS VARCHAR), '')) AS id, ts, CAST(ts AS DATE) AS date,
  CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
  CAST(dayofweek(ts) AS INTEGER) AS day_of_week, coalesce(dayofweek(ts) IN ({days}), false) AS is_weekend
FROM ({DISTINCT_RIDE_TIMESTAMPS_SQL})
"""


DIM_DATES_SQL = _dates_sql("1, 7")
DIM_DATES_CORRECTED_SQL = _dates_sql("0, 6")

JOIN_RIDES_REQUESTS_SQL = f"""
SELECT r.id AS ride_id, r.request_id, r.started_at, r.ended_at, r.pickup_latitude, r.pickup_longitude,
  r.dropoff_latitude, r.dropoff_longitude, r.distance, r.cost, q.requested_by, q.requested_at, q.approved_at, q.reason
FROM ({DIM_RIDES_SQL}) r LEFT JOIN ({DIM_REQUESTS_SQL}) q ON r.request_id = q.id
"""


KILOMETERS_SQL = "CAST(sum(distance) * 100 AS HUGEINT)"


def _fact_sql(requests_sql: str, per_km: str) -> str:
    return daily_sql(f"""
  SELECT CAST(r.started_at AS DATE) AS date, q.id AS req_id, r.id AS ride_id, r.cost, r.distance,
    date_diff('minute', r.started_at, r.ended_at) AS ride_min,
    date_diff('minute', q.requested_at, q.approved_at) AS sla_min
  FROM ({DIM_RIDES_SQL}) r LEFT JOIN ({requests_sql}) q ON r.request_id = q.id""", per_km)


def daily_sql(rides_sql: str, per_km: str = KILOMETERS_SQL) -> str:
    """The daily fact over rides (date, req_id, ride_id, cost, distance, ride_min, sla_min)."""
    return f"""
WITH j AS ({rides_sql})
SELECT date,
  count(DISTINCT req_id) AS ride_requests_count,
  count(DISTINCT ride_id) AS rides_count,
  CAST(sum(cost) AS DECIMAL(26,2)) AS total_rides_cost,
  CAST(CAST(CAST(sum(cost) * 100 AS HUGEINT) * 10000 // NULLIF({per_km}, 0) AS DECIMAL(38,0)) / 10000 AS DECIMAL(26,4)) AS average_cost_per_kilometer,
  CAST(sum(ride_min) // NULLIF(count(ride_min), 0) AS BIGINT) AS average_ride_duration,
  CAST(sum(sla_min) // NULLIF(count(sla_min), 0) AS BIGINT) AS average_ride_request_sla,
  CAST(CAST(CAST(sum(cost) * 100 AS HUGEINT) // NULLIF(count(cost), 0) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS average_ride_cost,
  CAST(CAST(CAST(sum(distance) * 100 AS HUGEINT) // NULLIF(count(distance), 0) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS average_ride_distance
FROM j GROUP BY date
"""


FACT_DAILY_RIDES_SQL = _fact_sql(DIM_REQUESTS_SQL, "count(DISTINCT ride_id) * 100")
FACT_DAILY_RIDES_CORRECTED_SQL = _fact_sql(DIM_REQUESTS_CORRECTED_SQL, KILOMETERS_SQL)

MONTHLY_AGENCY_RIDES_SQL = """
SELECT agency, year, month, rides, total_cost, total_distance,
  CAST(CAST(CAST(total_cost * 100 AS HUGEINT) * 10000 // NULLIF(CAST(total_distance * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) / 10000
    AS DECIMAL(26,4)) AS cost_per_kilometer
FROM (
  SELECT upper(nome_orgao) AS agency, CAST(year(data_inicio) AS INTEGER) AS year, CAST(month(data_inicio) AS INTEGER) AS month,
    count(*) AS rides, CAST(sum(valor_corrida) AS DECIMAL(26,2)) AS total_cost,
    CAST(sum(km_total) AS DECIMAL(26,2)) AS total_distance
  FROM taxi_rides WHERE km_total > 0 GROUP BY ALL)
"""
