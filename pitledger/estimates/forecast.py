"""Forecast daily volume for each loading area.

A single area's time series is too noisy to estimate weekly seasonality or trend, but all areas
share both. They are fitted once on site-wide daily totals, and only the share of that total is
estimated per area.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import sum_or_zero
from pitledger.operators.columns import filter_not_null
from pitledger.schema import VOLUME
from pitledger.storage.scratch import materialise

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 180

# Ridge penalties: the effective days of data at which a weekday effect or trend is shrunk by half.
WEEKDAY_PRIOR = 1.0
TREND_PRIOR = 1.0

_TREND_UNIT_DAYS = 100


@dataclass(frozen=True)
class SiteRhythm:
    """Linear model of site-wide volume per working day: intercept, trend and weekday effects."""

    start: date
    coefficients: np.ndarray

    @classmethod
    def fit(cls, totals: dict[date, float], start: date) -> "SiteRhythm":
        """Fit a recency-weighted ridge regression on the daily totals before ``start``."""
        features = np.array([_build_features(day, start) for day in totals])
        weighted_features = features.T * [
            _recency_weight((start - day).days) for day in totals
        ]
        penalty = np.diag([0.0, TREND_PRIOR, *[WEEKDAY_PRIOR] * 7])
        rhs = weighted_features @ list(totals.values())
        return cls(
            start, np.linalg.lstsq(weighted_features @ features + penalty, rhs)[0]
        )

    def expected(self, day: date) -> float:
        """Return the predicted site-wide volume for ``day``, floored at 0."""
        return max(0.0, float(self.coefficients @ _build_features(day, self.start)))


def _build_features(day: date, start: date) -> list[float]:
    weekday_one_hot = [float(day.weekday() == weekday) for weekday in range(7)]
    return [1.0, (day - start).days / _TREND_UNIT_DAYS, *weekday_one_hot]


def _recency_weight(age_days):
    """Return the exponential decay weight for ``age_days``, which may be a number or a Column."""
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def forecast_volumes(trips: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Compute ``forecast_bcm`` per area and day from ``start``, training only on earlier trips.

    ``actual_bcm`` is the observed volume, and ``baseline_bcm`` is the area's unweighted mean per
    calendar day, which the forecast should outperform. Only one total per date is collected to
    the driver.
    """
    date_col = F.col("operation_date")
    daily_volumes = materialise(
        filter_not_null(trips, "operation_date")
        .where(F.col("loading_area") != "")
        .groupBy("loading_area", date_col)
        .agg(sum_or_zero(VOLUME).alias("actual_bcm"))
    )
    history = daily_volumes.where(date_col < start)
    totals = dict(history.groupBy(date_col).agg(F.sum("actual_bcm")).collect())
    totals = totals or {start - timedelta(1): 0.0}
    model = SiteRhythm.fit(totals, start)
    weighted_total = sum(
        total * _recency_weight((start - day).days) for day, total in totals.items()
    )

    weighted_volume = F.sum(
        F.col("actual_bcm") * _recency_weight(F.datediff(F.lit(start), date_col))
    )
    area_stats = history.groupBy("loading_area").agg(
        (F.sum("actual_bcm") / (start - min(totals)).days).alias("baseline_bcm"),
        (weighted_volume / (weighted_total or 1.0)).alias("share"),
    )
    horizon = [start + timedelta(offset) for offset in range(days)]
    site_forecasts = [
        F.struct(F.lit(day), F.lit(model.expected(day))) for day in horizon
    ]
    return (
        area_stats.select(
            "*",
            F.inline(F.array(*site_forecasts)).alias(
                "operation_date", "expected_total"
            ),
        )
        .join(
            daily_volumes.where(date_col >= start),
            ["loading_area", "operation_date"],
            "left",
        )
        .select(
            "loading_area",
            "operation_date",
            F.coalesce("actual_bcm", F.lit(0.0)).alias("actual_bcm"),
            "baseline_bcm",
            (F.col("share") * F.col("expected_total")).alias("forecast_bcm"),
        )
    )
