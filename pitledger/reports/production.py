"""Production volume and material movement reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.functions.dates import operation_month
from pitledger.functions.numbers import stable_sort_key
from pitledger.operators.columns import filter_not_null
from pitledger.operators.running import add_running_total
from pitledger.schema import DISTANCE, ORE, ROUTE, VOLUME, WASTE_MATERIALS


def monthly_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trips, volume and truck counts by month, material group and shift.

    The result includes subtotals and a grand total; ``level`` distinguishes their nulls from nulls
    in the data. Trips are pre-aggregated per truck so the four rollup levels expand far fewer rows.
    """
    levels = ("month", "material_group", "work_shift")
    per_truck = trips.groupBy(operation_month(), *levels[1:], "truck_code").agg(
        F.count("*").alias("trips"),
        F.sum(VOLUME).alias("volume"),
        F.count(VOLUME).alias("loads"),
    )
    placeholder_row = trips.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("trips")
    )
    level = (
        F.when(F.grouping("month") == 1, "total")
        .when(F.grouping("material_group") == 1, "month")
        .when(F.grouping("work_shift") == 1, "material")
        .otherwise("shift")
    )
    measures = {
        "total_trips": F.sum("trips"),
        "total_volume_bcm": F.sum("volume"),
        "avg_volume_per_trip": F.try_divide(F.sum("volume"), F.sum("loads")),
        "trucks": F.count_distinct("truck_code"),
    }
    return (
        per_truck.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            level.alias("level"), *(expr.alias(name) for name, expr in measures.items())
        )
        .where((F.col("total_trips") > 0) | (F.col("level") == "total"))
        .select("level", *levels, *measures)
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return each loading area's daily volume, zero-filled between its first and last dates.

    Includes the month-to-date total, 7-day moving average and 7-day lag. The windows operate on
    daily aggregates rather than individual trips.
    """
    day = F.col("operation_date")
    area_window = Window.partitionBy("loading_area").orderBy(day)
    month_window = Window.partitionBy("loading_area", F.trunc(day, "month")).orderBy(
        day
    )
    daily_volumes = (
        filter_not_null(trips, "loading_area", "operation_date")
        .groupBy("loading_area", day)
        .agg(sum_or_zero(VOLUME).alias("volume_bcm"))
        .withColumn(
            "idle_until", F.coalesce(F.date_sub(F.lead(day).over(area_window), 1), day)
        )
        .withColumn("calendar_day", F.explode(F.sequence(day, "idle_until")))
        .select(
            "loading_area",
            F.col("calendar_day").alias("operation_date"),
            F.when(F.col("calendar_day") == day, F.col("volume_bcm"))
            .otherwise(0.0)
            .alias("volume_bcm"),
        )
    )
    return daily_volumes.withColumns(
        {
            "month_to_date_bcm": F.sum("volume_bcm").over(month_window),
            "mean_7d_bcm": F.avg("volume_bcm").over(area_window.rowsBetween(-6, 0)),
            "week_before_bcm": F.lag("volume_bcm", 7).over(area_window),
        }
    )


def stripping_ratio(trips: DataFrame) -> DataFrame:
    """Return the monthly and cumulative waste-to-ore ratio for each loading area.

    Rehandled material is excluded because it has already been excavated once.
    """
    material = F.col("material_group")
    excavated = filter_not_null(trips, "loading_area", "operation_date").where(
        material.isin(ORE, *WASTE_MATERIALS)
        & ~F.col("production_activity").eqNullSafe("REHANDLE")
    )
    running_window = Window.partitionBy("loading_area").orderBy("month")
    return (
        excavated.groupBy("loading_area", operation_month())
        .agg(
            sum_or_zero(VOLUME, material != ORE).alias("waste_bcm"),
            sum_or_zero(VOLUME, material == ORE).alias("ore_bcm"),
        )
        .withColumns(
            {
                "ratio": F.try_divide("waste_bcm", "ore_bcm"),
                "ratio_to_date": F.try_divide(
                    F.sum("waste_bcm").over(running_window),
                    F.sum("ore_bcm").over(running_window),
                ),
            }
        )
    )


def haul_effort(trips: DataFrame) -> DataFrame:
    """Rank routes by haul effort (volume times distance), with their cumulative share of the total.

    Haul effort drives fuel and tyre costs, and a few routes account for most of it.
    """
    routes = (
        filter_not_null(trips, *ROUTE)
        .where((F.col(VOLUME) > 0) & (F.col(DISTANCE) > 0))
        .groupBy(*ROUTE)
        .agg(
            F.sum(VOLUME).alias("volume_bcm"),
            F.sum(F.col(VOLUME) * F.col(DISTANCE)).alias("effort_bcm_m"),
        )
    )
    sort_keys = [stable_sort_key(F.col("effort_bcm_m")).desc(), *ROUTE]
    return add_running_total(routes, [], sort_keys, "effort_bcm_m").select(
        *ROUTE,
        "volume_bcm",
        (F.col("effort_bcm_m") / 1000).alias("effort_bcm_km"),
        (F.col("effort_bcm_m") / F.col("volume_bcm")).alias("weighted_distance_m"),
        F.try_divide("running", "total").alias("cumulative_share"),
    )


def stockpile_balance(trips: DataFrame) -> DataFrame:
    """Return daily inflow, outflow and running balance per stockpile and material group.

    A stockpile is any area with both inbound and outbound trips. The opening balance is zero, so
    a stockpile filled before the first recorded trip can go negative.
    """
    movements = F.array(
        F.struct(F.col("dumping_area").alias("area"), F.lit(True).alias("inward")),
        F.struct(F.col("loading_area").alias("area"), F.lit(False).alias("inward")),
    )
    is_inbound = F.col("inward")
    daily = (
        filter_not_null(trips, "operation_date")
        .select("material_group", "operation_date", VOLUME, F.inline(movements))
        .where(F.col("area") != "")
        .groupBy("area", "material_group", "operation_date")
        .agg(
            sum_or_zero(VOLUME, is_inbound).alias("in_bcm"),
            sum_or_zero(VOLUME, ~is_inbound).alias("out_bcm"),
            F.bool_or(is_inbound).alias("receives"),
            F.bool_or(~is_inbound).alias("gives"),
        )
    )
    area = Window.partitionBy("area")
    running_window = Window.partitionBy("area", "material_group").orderBy(
        "operation_date"
    )
    return (
        daily.withColumn(
            "stocks", F.bool_or("receives").over(area) & F.bool_or("gives").over(area)
        )
        .where("stocks")
        .withColumn(
            "balance_bcm",
            F.sum(F.col("in_bcm") - F.col("out_bcm")).over(running_window),
        )
        .drop("receives", "gives", "stocks")
    )
