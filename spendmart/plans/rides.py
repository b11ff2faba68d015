"""The ride star: request, ride and calendar dimensions and the daily ride fact.

Builders are pure ``DataFrame -> DataFrame`` functions over the raw ride table.  By
default they compute what the published star computes, defects included; the
``corrected`` builders fix them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.contracts import RIDE_KEY, RIDE_NAMES, RIDE_TIMES
from spendmart.functions.keys import null_safe_key, packed_id, repack, surrogate_key, unpacked_id
from spendmart.functions.numeric import avg_trunc_decimal, avg_trunc_long, ratio_trunc
from spendmart.functions.time import day_of_week, minutes_between, weekend_flag
from spendmart.operators.dedup import distinct_values, one_per_key, positive

UNKNOWN_DESTINATION = "UNKNOWN_DESTINATION"


def request_id() -> F.Column:
    """Request id: hash of the request time and the agency exactly as stored."""
    return surrogate_key("data_abertura", "nome_orgao")


def ride_id() -> F.Column:
    """Ride id: hash of the ride number and the actual drop-off longitude (or a marker)."""
    return surrogate_key("qru_corrida", F.coalesce(F.col("destino_efetivo_longitude").cast("string"), F.lit(UNKNOWN_DESTINATION)))


def request_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        request_id().alias("id"),
        F.upper("nome_orgao").alias("requested_by"),
        F.col("data_abertura").alias("requested_at"),
        F.col("data_despacho").alias("approved_at"),
        F.upper("motivo_corrida").alias("reason"),
        F.col("destino_solicitado_latitude").alias("requested_dropoff_latitude"),
        F.col("destino_solicitado_longitude").alias("requested_dropoff_longitude"),
        F.col("conteste_info").alias("commentary"),
    )


def dim_requests(raw: DataFrame) -> DataFrame:
    """Distinct requests over all eight columns; one id may sit on several rows."""
    return repack(repack(request_rows(raw), ["id"], packed_id).distinct(), ["id"], unpacked_id)


def dim_requests_corrected(raw: DataFrame) -> DataFrame:
    """One row per request id (the NULL id is one group)."""
    return one_per_key(request_rows(raw), ["id"])


def ride_rows(raw: DataFrame) -> DataFrame:
    return positive(raw, "km_total").select(
        ride_id().alias("id"),
        request_id().alias("request_id"),
        F.col("data_inicio").alias("started_at"),
        F.col("data_final").alias("ended_at"),
        F.col("origem_latitude").alias("pickup_latitude"),
        F.col("origem_longitude").alias("pickup_longitude"),
        F.col("destino_efetivo_latitude").alias("dropoff_latitude"),
        F.col("destino_efetivo_longitude").alias("dropoff_longitude"),
        F.col("km_total").alias("distance"),
        F.col("valor_corrida").alias("cost"),
    )


def dim_rides(raw: DataFrame) -> DataFrame:
    """One row per ride id among rides with a positive distance."""
    ids = ["id", "request_id"]
    return repack(one_per_key(repack(ride_rows(raw), ids, packed_id), ["id"]), ids, unpacked_id)


def dim_rides_corrected(raw: DataFrame) -> DataFrame:
    """One row per (base, ride number, actual drop-off longitude), with unambiguous ids.

    Ids hash the parts with a NULL-aware separator, so two bases with one ride number
    never merge and NULL differs from any text.
    """
    rows = positive(raw, "km_total").select(
        "base_origem",
        "qru_corrida",
        F.col("destino_efetivo_longitude").alias("dropoff_longitude"),
        null_safe_key("data_abertura", "nome_orgao").alias("request_id"),
        F.col("data_inicio").alias("started_at"),
        F.col("data_final").alias("ended_at"),
        F.col("origem_latitude").alias("pickup_latitude"),
        F.col("origem_longitude").alias("pickup_longitude"),
        F.col("destino_efetivo_latitude").alias("dropoff_latitude"),
        F.col("km_total").alias("distance"),
        F.col("valor_corrida").alias("cost"),
    )
    one = one_per_key(rows, ["base_origem", "qru_corrida", "dropoff_longitude"])
    return one.select(
        null_safe_key("base_origem", "qru_corrida", "dropoff_longitude").alias("id"),
        "base_origem",
        "qru_corrida",
        "request_id",
        "started_at",
        "ended_at",
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        "distance",
        "cost",
    )


def distinct_timestamps(raw: DataFrame) -> DataFrame:
    """Every distinct value of the five ride time columns, with one NULL if any."""
    return distinct_values(raw, RIDE_TIMES, "ts")


def dim_dates(raw: DataFrame, corrected: bool = False) -> DataFrame:
    """Calendar attributes of every observed ride timestamp (plus one NULL row)."""
    ts = distinct_timestamps(raw)
    return ts.select(
        F.sha2(F.coalesce(F.col("ts").cast("string"), F.lit("")), 256).alias("id"),
        "ts",
        F.col("ts").cast("date").alias("date"),
        F.month("ts").cast("int").alias("month"),
        F.year("ts").cast("int").alias("year"),
        day_of_week("ts").alias("day_of_week"),
        weekend_flag("ts", corrected=corrected).alias("is_weekend"),
    )


def _attach_requests(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Each ride with every request row of its request id, or NULL request columns.

    Both sides grow with the data, so this is a shuffled equi-join; adaptive
    execution turns it into a broadcast join only when a side is measured small.
    """
    req = requests.select(
        F.col("id").alias("_req_id"), "requested_by", "requested_at", "approved_at", "reason"
    )
    return rides.join(req, rides["request_id"] == req["_req_id"], "left").select(
        F.col("id").alias("ride_id"),
        "request_id",
        "started_at",
        "ended_at",
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        "distance",
        "cost",
        "requested_by",
        "requested_at",
        "approved_at",
        "reason",
        "_req_id",
    )


def join_rides_requests(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Rides with their request's agency, times and reason; unmatched rides stay."""
    return _attach_requests(rides, requests).drop("_req_id")


def _daily(joined: DataFrame, per_km: bool) -> DataFrame:
    with_minutes = joined.select(
        F.col("started_at").cast("date").alias("date"),
        "_req_id",
        "ride_id",
        "cost",
        "distance",
        minutes_between("started_at", "ended_at").alias("_ride_min"),
        minutes_between("requested_at", "approved_at").alias("_sla_min"),
    )
    total_cost = F.sum("cost")
    per = ratio_trunc(total_cost, F.sum("distance")) if per_km else ratio_trunc(total_cost, F.count_distinct("ride_id"))
    return with_minutes.groupBy("date").agg(
        F.count_distinct("_req_id").cast("long").alias("ride_requests_count"),
        F.count_distinct("ride_id").cast("long").alias("rides_count"),
        total_cost.cast("decimal(26,2)").alias("total_rides_cost"),
        per.cast("decimal(26,4)").alias("average_cost_per_kilometer"),
        avg_trunc_long(F.col("_ride_min")).cast("long").alias("average_ride_duration"),
        avg_trunc_long(F.col("_sla_min")).cast("long").alias("average_ride_request_sla"),
        avg_trunc_decimal(F.col("cost")).alias("average_ride_cost"),
        avg_trunc_decimal(F.col("distance")).alias("average_ride_distance"),
    )


def fact_daily_rides(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Daily ride fact as published: cost per ride is labelled per kilometre."""
    return _daily(_attach_requests(rides, requests), per_km=False)


def fact_daily_rides_corrected(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Daily ride fact with cost per kilometre divided by total distance."""
    return _daily(_attach_requests(rides, requests), per_km=True)


def monthly_agency_rides(raw: DataFrame) -> DataFrame:
    """Rides that covered a distance, per upper-cased agency and month of the ride start.

    Counts rows (a repeated raw row counts again), sums fare and distance, and gives
    fare per kilometre truncated to 4 places.  Agencies are grouped after upper-casing,
    so spelling variants in case meet; rides with no start form a NULL month.
    """
    rides = positive(raw, "km_total").select(
        F.upper("nome_orgao").alias("agency"),
        F.year("data_inicio").cast("int").alias("year"),
        F.month("data_inicio").cast("int").alias("month"),
        "valor_corrida",
        "km_total",
    )
    out = rides.groupBy("agency", "year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("rides"),
        F.sum("valor_corrida").cast("decimal(26,2)").alias("total_cost"),
        F.sum("km_total").cast("decimal(26,2)").alias("total_distance"),
    )
    return out.withColumn("cost_per_kilometer", ratio_trunc(F.col("total_cost"), F.col("total_distance")))


def latest_versions(raw: DataFrame) -> DataFrame:
    """One raw row per ride that covered a distance: its greatest version, by confirmation time first.

    Rides go by base and number; without a number, each distinct row is a ride.
    """
    rides = positive(raw, "km_total").select(*RIDE_NAMES)
    version = F.max(F.struct(F.col("ateste_setorial_data").alias("confirmed"), F.struct(*RIDE_NAMES).alias("row")))
    numbered = rides.where("qru_corrida IS NOT NULL").groupBy("base_origem", "qru_corrida").agg(version["row"].alias("row")).select("row.*")
    others = rides.where("qru_corrida IS NULL").distinct()
    return numbered.withColumn("id", null_safe_key("base_origem", "qru_corrida")).union(others.withColumn("id", null_safe_key(*RIDE_NAMES)))


def latest_rides(raw: DataFrame) -> DataFrame:
    """The ride dimension over ``latest_versions``, with each ride's request id and times, so the daily fact needs no join.

    Versions compare column by column, so the columns after the last one that is used here can't change the result.
    They are left out, which more than halves what is shuffled; rides without a number carry their id instead.
    """
    rides = positive(raw, "km_total")
    used = RIDE_NAMES[: RIDE_NAMES.index("data_final") + 1]
    version = F.max(F.struct("ateste_setorial_data", *[c for c in used if c not in RIDE_KEY]))
    numbered = rides.where("qru_corrida IS NOT NULL").groupBy(*RIDE_KEY).agg(version.alias("row"))
    numbered = numbered.select(null_safe_key(*RIDE_KEY).alias("id"), "row.*")
    others = rides.where("qru_corrida IS NULL").select(null_safe_key(*RIDE_NAMES).alias("id"), *numbered.columns[1:]).distinct()
    return numbered.union(others).select(
        "id",
        null_safe_key("data_abertura", "nome_orgao").alias("request_id"),
        F.col("data_abertura").alias("requested_at"),
        F.col("data_despacho").alias("approved_at"),
        F.col("data_inicio").alias("started_at"),
        F.col("data_final").alias("ended_at"),
        F.col("km_total").alias("distance"),
        F.col("valor_corrida").alias("cost"),
    )


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per request: the time it was made and the agency that made it, NULLs equal."""
    requests = raw.select(F.col("data_abertura").alias("requested_at"), F.col("nome_orgao").alias("requested_by")).distinct()
    return requests.select(null_safe_key("requested_at", "requested_by").alias("id"), "requested_at", "requested_by")


def fact_latest_rides(rides: DataFrame) -> DataFrame:
    """Daily fact over ``latest_rides``."""
    return _daily(rides.withColumnsRenamed({"id": "ride_id", "request_id": "_req_id"}), per_km=True)
