"""Aggregations of the readings feed whose size does not grow with the feed's row count."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtmart.functions.dates import year_and_month
from droughtmart.operators.daily import with_station_day
from droughtmart.operators.star import with_station
from droughtmart.rules import in_range

PERCENTILES = (5, 50, 95, 99)

# A sketch keeps the 2^15 lowest hashes: it is exact up to that many values, and has a standard error of 0.55% beyond.
_LOG_SKETCH_ENTRIES = 15
# With this many counters, the error in a station's count is less than 0.1% of the feed's row count.
_TRACKED_STATIONS = 4096


def temperature_quantiles(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the 5th, 50th, 95th and 99th percentiles of valid temperatures per zone and month.

    Valid temperatures have at most 11,001 distinct values, so their histogram is as compact and mergeable
    as a quantile sketch while giving exact results.
    """
    group_cols = ("zone_geo", "annee", "mois")
    window = Window.partitionBy(*group_cols)
    running_count = F.col("at_or_below")
    total = F.col("nb_releves")
    return (
        with_station(
            with_station_day(readings).filter(in_range("temp_c")),
            stations,
            "zone_geo",
            skewed=True,
        )
        .groupBy("zone_geo", F.trunc("date_complete", "month").alias("month"), "temp_c")
        .count()
        .select("*", *year_and_month(F.col("month")))
        .withColumn("at_or_below", F.sum("count").over(window.orderBy("temp_c")))
        .withColumn("nb_releves", F.sum("count").over(window))
        .groupBy(*group_cols, "nb_releves")
        .agg(
            *(
                F.min(F.when(running_count * 100 >= total * p, F.col("temp_c"))).alias(
                    f"p{p:02d}"
                )
                for p in PERCENTILES
            )
        )
    )


def feed_coverage(readings: DataFrame) -> DataFrame:
    """Count readings exactly and estimate distinct stations and station-days, per month and in total.

    The total merges the monthly sketches, so the feed is scanned once. A theta sketch depends only on the
    set of input values, so duplicates and row order do not affect the estimates.
    """
    sketch_inputs = {
        "nb_stations": F.col("st_id"),
        "nb_stations_jours": F.xxhash64("st_id", "date_complete"),
    }
    monthly_sketches = (
        with_station_day(readings)
        .groupBy(F.trunc("date_complete", "month").alias("month"))
        .agg(
            F.count("*").alias("nb_releves"),
            *(
                F.theta_sketch_agg(value, _LOG_SKETCH_ENTRIES).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .withColumn(
            "periode",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("total"))),
        )
    )
    # Ensure the total row exists even when the feed is empty.
    zero_total = readings.sparkSession.sql(
        "SELECT 'total' AS periode, 0L AS nb_releves"
    )
    return (
        monthly_sketches.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("periode")
        .agg(
            F.sum("nb_releves").alias("nb_releves"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _LOG_SKETCH_ENTRIES)
                ).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def find_heavy_hitter_stations(
    readings: DataFrame, share_threshold: Decimal = Decimal("0.045")
) -> DataFrame:
    """Find stations whose estimated share of the readings exceeds ``share_threshold``, using a frequent-items sketch.

    The default finds every station above 5% of the feed and none below 4%.
    """
    top_k = F.expr(
        f"approx_top_k(st_id, {math.ceil(2 / share_threshold)}, {_TRACKED_STATIONS})"
    )
    return (
        readings.filter(F.col("st_id").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("nb_total"))
        .select(F.inline("top").alias("st_id", "nb_estime"), "nb_total")
        .filter(F.col("nb_estime") > F.col("nb_total") * share_threshold)
    )
