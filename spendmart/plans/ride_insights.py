"""What the latest versions of all rides tell: fares that don't fit, and flows between cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.operators.nearest import nearest_places
from spendmart.operators.ranks import matches, medians, ranked_values
from spendmart.session import stage

LEAST_DIFFERENCE = 0.001
MOST_DEVIATIONS = 6


def fare_lines(rides: DataFrame, run_dir: str) -> DataFrame:
    """``rides`` (base_origem, km_total, valor_corrida) -> base_origem, slope, intercept of its usual fares.

    The slope joins the medians of the shortest and the longest third of a base's rides, and the
    intercept is the median of what is left, so outliers hardly bend the line.
    """
    base = ["base_origem"]
    km, fare = F.col("km_total"), F.col("valor_corrida")
    ranks = ranked_values(rides.select(*base, km.alias("value")), base, run_dir)
    thirds = ranks.groupBy(*base).agg(
        F.min(F.when(F.col("upto") * 3 >= F.col("total"), F.col("value"))).alias("short"),
        F.max(F.when((F.col("total") - F.col("upto") + F.col("times")) * 3 >= F.col("total"), F.col("value"))).alias("long"),
    )
    ends = {"short": km <= F.col("short"), "long": km >= F.col("long")}
    measures = F.array(*[F.when(inside, F.struct(F.lit(f"{end}_{name}").alias("measure"), value.alias("value"))) for end, inside in ends.items() for name, value in (("km", km), ("fare", fare))])
    measured = rides.join(thirds, matches(rides, thirds, base)).select(rides["base_origem"], F.explode(measures).alias("m")).where("m IS NOT NULL")
    middle = medians(measured.select(*base, "m.*"), [*base, "measure"], run_dir)

    def of(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("median")))

    slope = F.coalesce(F.try_divide(of("long_fare") - of("short_fare"), of("long_km") - of("short_km")), F.lit(0.0))
    slopes = stage(rides.sparkSession, middle.groupBy(*base).agg(slope.alias("slope")), run_dir, "slopes")
    rest = rides.join(slopes, matches(rides, slopes, base)).select(rides["base_origem"], (fare.cast("double") - F.col("slope") * km.cast("double")).alias("value"))
    left = medians(rest, base, run_dir)
    return slopes.join(left, matches(slopes, left, base)).select(slopes["base_origem"], "slope", F.col("median").alias("intercept"))


def unusual_fares(rides: DataFrame, run_dir: str) -> DataFrame:
    """Rides with a fare that is far off what their base usually charges for the distance.

    Far off means by more than LEAST_DIFFERENCE and MOST_DEVIATIONS times the base's median
    deviation.  ``rides`` are latest versions; those without a positive fare are left out.
    """
    spark, base = rides.sparkSession, ["base_origem"]
    rides = stage(spark, rides.where("valor_corrida > 0").select(*base, "qru_corrida", "data_inicio", "km_total", "valor_corrida"), run_dir, "rides")
    lines = fare_lines(rides, run_dir)
    usual = F.col("intercept") + F.col("slope") * F.col("km_total").cast("double")
    priced = rides.join(lines, matches(rides, lines, base)).select(*[rides[c] for c in rides.columns], usual.alias("usual_fare"))
    priced = stage(spark, priced.withColumn("off", F.abs(F.col("valor_corrida").cast("double") - F.col("usual_fare"))), run_dir, "priced")
    usually = medians(priced.select(*base, F.col("off").alias("value")), base, run_dir)
    far = (F.col("off") > LEAST_DIFFERENCE) & (F.col("off") > MOST_DEVIATIONS * F.col("median"))
    return priced.join(usually, matches(priced, usually, base)).where(far).select(*[priced[c] for c in [*rides.columns, "usual_fare"]])


def place(latitude: str, longitude: str) -> list[Column]:
    """These coordinates as latitude and longitude, both NULL unless both are present and on the globe."""
    valid = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    return [F.when(valid, F.col(latitude)).alias("latitude"), F.when(valid, F.col(longitude)).alias("longitude")]


def ride_flows(rides: DataFrame, run_dir: str) -> DataFrame:
    """Rides, distance and cost from city to city; a drop-off lies in the city of the nearest pickup point.

    ``rides`` are latest versions.  They are summed by city and drop-off point first, so what is
    joined grows with the number of places, which two decimals of a degree bound.
    """
    spark, at = rides.sparkSession, ["latitude", "longitude"]
    city = ["origem_cidade", "origem_uf"]
    rides = stage(spark, rides.select(*city, "origem_latitude", "origem_longitude", "destino_efetivo_latitude", "destino_efetivo_longitude", "km_total", "valor_corrida"), run_dir, "rides")
    pickups = rides.select(*place("origem_latitude", "origem_longitude"), *city).where("latitude IS NOT NULL AND origem_cidade IS NOT NULL")
    most = pickups.groupBy(*at, *city).agg((-F.count("*")).alias("rank")).groupBy(*at).agg(F.min(F.struct("rank", *city)).alias("city"))
    cities = stage(spark, most.select(*at, F.col("city.origem_cidade").alias("destination_city"), F.col("city.origem_uf").alias("destination_state")), run_dir, "cities")

    totals = [F.sum("km_total").alias("km_total"), F.sum("valor_corrida").alias("valor_corrida")]
    to_points = rides.select(*city, *place("destino_efetivo_latitude", "destino_efetivo_longitude"), "km_total", "valor_corrida").groupBy(*city, *at).agg(F.count("*").alias("rides"), *totals)
    to_points = stage(spark, to_points, run_dir, "drop-offs")
    near = nearest_places(to_points.where("latitude IS NOT NULL").select(*at), cities.select(*at))
    named = near.join(cities.withColumnsRenamed({"latitude": "near_latitude", "longitude": "near_longitude"}), ["near_latitude", "near_longitude"])
    return (
        to_points.join(named, at, "left")
        .groupBy(F.col("origem_cidade").alias("origin_city"), F.col("origem_uf").alias("origin_state"), "destination_city", "destination_state")
        .agg(F.sum("rides").alias("rides"), F.sum("km_total").cast("decimal(26,2)").alias("total_distance"), F.sum("valor_corrida").cast("decimal(26,2)").alias("total_cost"))
    )
