"""Expected load of each api, for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.plans.access import access_entries
from logsieve.sinks.tables import saved

#: Hours of history behind a forecast.
HISTORY_HOURS = 7 * 24
#: Days for which an api's overall rate counts beside the rate at an hour of the day.
STEADY_DAYS = 2.0
FORECAST_SCHEMA = "api string, hour_start timestamp, period string, forecast double, actual bigint"


def forecast_hours(hourly: DataFrame, end: int, begin: int) -> DataFrame:
    """Requests expected of every api in the 24 hours before and after hour ``end``.

    ``hourly`` has ``api, hour, requests``; hours count from 1970 in UTC and lie
    in ``begin <= hour < end``.  A day's forecast uses only what came before that
    day.  It is either the api's usual rate at that hour of the day or its requests
    of the day before, whichever was closer, over all apis, one day earlier.
    """
    # `back` is the number of days from a forecast's first hour to `end`; 2 serves the choice for 1.
    back = F.explode(F.array(*map(F.lit, (0, 1, 2))))
    first = F.lit(end) - 24 * F.col("back")
    known = (hourly.withColumn("back", back).where((F.col("hour") < first) & (F.col("hour") >= first - HISTORY_HOURS))
             .groupBy("api", "back", F.pmod(F.col("hour") - end, F.lit(24)).alias("turn"))
             .agg(F.sum("requests").alias("same_hour"),
                  F.sum(F.when(F.col("hour") >= first - 24, F.col("requests"))).alias("day_before")))
    slots = (hourly.select("api").distinct().withColumn("back", back)
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("hour", first + F.col("turn")))
    none = F.lit(0)
    days = F.greatest(F.least(first - begin, F.lit(HISTORY_HOURS)) / 24, F.lit(1.0))
    rate = F.sum(F.coalesce("same_hour", none)).over(Window.partitionBy("api", "back")) / (24 * days)
    rows = (slots.join(known, ["api", "back", "turn"], "left").join(hourly, ["api", "hour"], "left")
            .withColumn("usual", (F.coalesce("same_hour", none) + STEADY_DAYS * rate) / (days + STEADY_DAYS))
            .withColumn("day_before", F.coalesce("day_before", none).cast("double"))
            .withColumn("actual", F.when(F.col("back") > 0, F.coalesce("requests", none))))
    rows = saved(rows.select("api", "hour", "back", "usual", "day_before", "actual"), "forecasts")
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("actual")))
    choice = (rows.where("back > 0").groupBy((F.col("back") - 1).alias("back"))
              .agg((error("day_before") < error("usual")).alias("repeat")))
    return rows.where("back < 2").join(choice, "back").select(
        "api", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        F.when(F.col("back") == 1, "test").otherwise("next").alias("period"),
        F.when(F.col("repeat"), F.col("day_before")).otherwise(F.col("usual")).alias("forecast"), "actual")


def forecast_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests of each api for the next day, and what the day before would have been forecast as.

    The next day starts with the hour of the latest entry, which may be incomplete
    and is not used.  ``actual`` is null for hours to come.
    """
    hour = F.floor(F.unix_seconds("kafka_ts") / 3600).alias("hour")
    hourly = saved(access_entries(spark, tables_dir).groupBy("api", hour).agg(F.count("*").alias("requests")),
                   "hourly_requests")
    begin, end = hourly.agg(F.min("hour"), F.max("hour")).first()
    if end is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    return forecast_hours(hourly.where(F.col("hour") < end), end, begin)
