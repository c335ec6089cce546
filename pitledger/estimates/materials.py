"""Impute missing material groups. Trips without one are excluded from three warehouse tables.

The classifier is a decision list (Yarowsky, 1994). It learns one rule per value of each feature
set, such as the activity or the dumping area, and applies the most reliable matching rule.
Rules are stored as DataFrames, so the number of areas isn't limited by one machine's memory.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.concurrency import map_concurrently
from pitledger.functions.aggregates import weighted_mode
from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.schema import ROUTE
from pitledger.storage.scratch import materialise

FEATURES = ("production_activity", *ROUTE)
INPUT_COLUMNS = ("trip_ref", "operation_date", *FEATURES, "material_group")

ACTIVITY = ("production_activity",)
RULE_FEATURE_SETS = (
    ACTIVITY,
    ("loading_area",),
    ("dumping_area",),
    (*ACTIVITY, "dumping_area"),
)


@dataclass(frozen=True)
class MaterialModel:
    """Decision list with one rule table per feature set and a default group for unmatched trips."""

    rules: list[DataFrame]
    default_group: str | None

    @classmethod
    def fit(cls, trips: DataFrame) -> "MaterialModel":
        """Fit the model on trips that have a material group."""
        counts = materialise(
            trips.where(F.col("material_group") != "")
            .groupBy(*FEATURES, "material_group")
            .agg(
                F.count("*").alias("trips"),
                F.count_distinct("operation_date").alias("days"),
            )
        )
        rules = map_concurrently(
            trips.sparkSession,
            lambda feature_cols: materialise(_fit_rules(counts, feature_cols)),
            RULE_FEATURE_SETS,
        )
        return cls(rules, _fit_rules(counts, ()).first()["rule"]["group"])

    def estimate(self, trips: DataFrame) -> DataFrame:
        """Add ``estimated_group``, which is always a group seen in training."""
        default_rule = F.struct(
            F.lit(-1.0).alias("reliability"),
            F.lit(self.default_group).cast("string").alias("group"),
        )
        scored = trips.withColumn("best", default_rule)
        for feature_cols, rules in zip(RULE_FEATURE_SETS, self.rules):
            scored = lookup_join(scored, rules, feature_cols, "left")
            scored = scored.withColumn("best", F.greatest("best", "rule")).drop("rule")
        return scored.select(
            *trips.columns, F.col("best.group").alias("estimated_group")
        )


def _fit_rules(counts: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """Return the most frequent group and its reliability for each value of ``feature_cols``.

    The activity identifies the material being dug, so its rules use the observed proportion
    regardless of sample size. Area rules must exceed that with their Wilson lower bound. An
    excavator digs one material all shift, so independent observations are counted as days per
    route rather than trips.
    """
    proportion = F.max("trips") / F.sum("trips")
    reliability = (
        proportion
        if feature_cols == ACTIVITY
        else _wilson_lower_bound(proportion, F.sum("days"))
    )
    rule = F.struct(
        reliability.alias("reliability"),
        weighted_mode("material_group", "trips").alias("group"),
    )
    return (
        counts.groupBy(*feature_cols, "material_group")
        .agg(F.sum("trips").alias("trips"), F.sum("days").alias("days"))
        .groupBy(*feature_cols)
        .agg(rule.alias("rule"))
    )


def _wilson_lower_bound(
    proportion: Column, sample_size: Column, z: float = 2.0
) -> Column:
    """Return the lower bound of the Wilson score interval for an observed proportion."""
    z2_over_n = z * z / sample_size
    margin = F.sqrt(
        z2_over_n * proportion * (1 - proportion) + z2_over_n * z2_over_n / 4
    )
    return (proportion + z2_over_n / 2 - margin) / (1 + z2_over_n)


def backtest_and_fill(trips: DataFrame, test_start: date) -> DataFrame:
    """Train on trips before ``test_start``, then predict for later trips and those with no group.

    ``role`` is ``test`` where the prediction can be compared with an actual group, else ``fill``.
    ``trips`` is read twice and should be materialised.
    """
    date_col = F.col("operation_date")
    group = F.col("material_group")
    role = F.when(group.isNull() | (group == ""), "fill").when(
        date_col >= test_start, "test"
    )
    trips_to_score = filter_not_null(trips.withColumn("role", role), "role")
    return MaterialModel.fit(trips.where(date_col < test_start)).estimate(
        trips_to_score
    )
