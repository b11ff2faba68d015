"""Questions that auditors ask of both stars' raw tables: odd fares, flows between cities, restated spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmart.contracts import EXPENSE_NAMES, RIDE_NAMES
from spendmart.jobs.expense_star import COST_CENTER_HISTORY_SQL, LEAF_CODE_SQL
from spendmart.plans import ride_insights as RN
from spendmart.plans.restated_spend import restated_unit_spend as restate
from spendmart.plans.rides import latest_versions
from spendmart.session import new_run_dir, read_input


def unusual_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides whose fare doesn't fit their distance, compared with other rides of the same base."""
    return RN.unusual_fares(latest_versions(read_input(spark, tables_dir, "taxi_rides")), new_run_dir(spark, "unusual_fares"))


def ride_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rides go from which city to which, how far and at what cost."""
    return RN.ride_flows(latest_versions(read_input(spark, tables_dir, "taxi_rides")), new_run_dir(spark, "ride_flows"))


def restated_unit_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend of every unit, alone and with all units below it in today's hierarchy."""
    return restate(read_input(spark, tables_dir, "public_expenses").select(*EXPENSE_NAMES), new_run_dir(spark, "restated_unit_spend"))


# Reference SQL (DuckDB dialect, over views named as the tables).

_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ["ateste_setorial_data", *RIDE_NAMES])
_LATEST = f"""latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM taxi_rides WHERE km_total > 0)
  QUALIFY qru_corrida IS NULL OR row_number() OVER (PARTITION BY base_origem, qru_corrida ORDER BY {_NEWEST_FIRST}) = 1)"""

UNUSUAL_FARES_SQL = f"""
WITH {_LATEST},
rides AS (SELECT base_origem, qru_corrida, data_inicio, km_total, valor_corrida, km_total::DOUBLE AS km, valor_corrida::DOUBLE AS fare
  FROM latest WHERE valor_corrida > 0),
shares AS (SELECT *, count(*) OVER (PARTITION BY base_origem ORDER BY km) AS up, count(*) OVER (PARTITION BY base_origem ORDER BY km DESC) AS down,
  count(*) OVER (PARTITION BY base_origem) AS n FROM rides),
cuts AS (SELECT base_origem, min(km) FILTER (3 * up >= n) AS short, max(km) FILTER (3 * down >= n) AS long FROM shares GROUP BY base_origem),
slopes AS (SELECT base_origem, coalesce((median(fare) FILTER (km >= long) - median(fare) FILTER (km <= short))
  / nullif(median(km) FILTER (km >= long) - median(km) FILTER (km <= short), 0), 0) AS slope
  FROM rides JOIN cuts USING (base_origem) GROUP BY base_origem),
usual AS (SELECT *, median(fare - slope * km) OVER (PARTITION BY base_origem) + slope * km AS usual_fare FROM rides JOIN slopes USING (base_origem)),
spread AS (SELECT *, median(abs(fare - usual_fare)) OVER (PARTITION BY base_origem) AS deviation FROM usual)
SELECT base_origem, qru_corrida, data_inicio, km_total, valor_corrida, usual_fare
FROM spread WHERE abs(fare - usual_fare) > greatest(0.001, 6 * deviation)
"""

RIDE_FLOWS_SQL = f"""
WITH {_LATEST},
pickups AS (SELECT origem_latitude AS lat, origem_longitude AS lon, origem_cidade AS city, origem_uf AS state, count(*) AS n FROM latest
  WHERE origem_cidade IS NOT NULL AND abs(origem_latitude) <= 90 AND abs(origem_longitude) <= 180 GROUP BY ALL),
cities AS (SELECT * FROM pickups QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY n DESC, city, state NULLS FIRST) = 1),
drops AS (SELECT DISTINCT destino_efetivo_latitude AS dlat, destino_efetivo_longitude AS dlon FROM latest
  WHERE abs(destino_efetivo_latitude) <= 90 AND abs(destino_efetivo_longitude) <= 180),
apart AS (SELECT dlat, dlon, lat, lon, city, state, 12742000 * asin(sqrt(least(1, sin(radians((lat - dlat)::DOUBLE) / 2) ** 2
  + cos(radians(lat::DOUBLE)) * cos(radians(dlat::DOUBLE)) * sin(radians((lon - dlon)::DOUBLE) / 2) ** 2))) AS metres FROM drops, cities),
least_apart AS (SELECT dlat, dlon, min(metres) AS nearest FROM apart GROUP BY ALL),
near AS (SELECT dlat, dlon, arg_min({{'city': city, 'state': state}}, {{'lat': lat, 'lon': lon}}) AS place
  FROM apart JOIN least_apart USING (dlat, dlon) WHERE metres < nearest + 1 GROUP BY ALL)
SELECT origem_cidade AS origin_city, origem_uf AS origin_state, place.city AS destination_city, place.state AS destination_state,
  count(*) AS rides, CAST(sum(km_total) AS DECIMAL(26,2)) AS total_distance, CAST(sum(valor_corrida) AS DECIMAL(26,2)) AS total_cost
FROM latest LEFT JOIN near ON dlat = destino_efetivo_latitude AND dlon = destino_efetivo_longitude GROUP BY ALL
"""

RESTATED_UNIT_SPEND_SQL = f"""
WITH RECURSIVE history AS ({COST_CENTER_HISTORY_SQL}),
own AS (SELECT {LEAF_CODE_SQL} AS unit, an_referencia AS y, me_referencia AS m, sum(va_custo) AS spend FROM public_expenses WHERE va_custo > 0 GROUP BY ALL),
above AS (SELECT DISTINCT unit, unit AS top FROM own
  UNION SELECT above.unit, parent_cost_center FROM above JOIN history ON top = cost_center AND valid_to IS NULL)
SELECT top AS cost_center, y AS reference_year, m AS reference_month,
  CAST(coalesce(sum(spend) FILTER (unit = top), 0) AS DECIMAL(26,2)) AS own_spend, CAST(sum(spend) AS DECIMAL(26,2)) AS total_spend
FROM own JOIN above USING (unit) GROUP BY ALL
"""
