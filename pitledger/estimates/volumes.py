"""Impute missing trip volumes. The marts include these trips in counts but not in volume totals.

A load is approximately the truck's capacity multiplied by fill factors for the material and the
excavator's bucket, so log volume is linear in the three categorical features.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import weighted_mode
from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.schema import VOLUME
from pitledger.storage.scratch import materialise, materialise_with_metrics

FEATURES = ("truck_category", "material_group", "excavator_model")
INPUTS = ("trip_ref", "operation_date", *FEATURES, VOLUME, "truck_code")

# Feature hashing keeps the number of coefficients fixed regardless of category cardinality.
NUM_HASHED_FEATURES = 2**14


@dataclass(frozen=True)
class VolumeModel:
    """Log-volume regression with its training label range and each truck's most common category."""

    regression: PipelineModel | None
    log_range: tuple[float, float]
    usual_categories: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "VolumeModel":
        """Fit the model on trips with a positive volume.

        Trains on one weighted row per feature combination, labelled with its log median volume.
        This keeps iterations cheap and the fit robust to outliers such as 10x data entry errors.
        """
        valid_trips = trips.where(F.col(VOLUME) > 0)
        usual_categories = materialise(
            filter_not_null(valid_trips, "truck_code", "truck_category")
            .groupBy("truck_code", "truck_category")
            .count()
            .groupBy("truck_code")
            .agg(weighted_mode("truck_category", "count").alias("usual_category"))
        )
        training_data, label_stats = materialise_with_metrics(
            valid_trips.groupBy(*FEATURES).agg(
                F.log(F.percentile_approx(VOLUME, 0.5, 1000)).alias("label"),
                F.count("*").alias("trips"),
            ),
            F.min("label").alias("least"),
            F.max("label").alias("greatest"),
        )
        if label_stats["least"] is None:
            return cls(None, (0.0, 0.0), usual_categories)
        stages = [
            FeatureHasher(
                inputCols=list(FEATURES),
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LinearRegression(weightCol="trips", regParam=1e-3, maxIter=25, tol=1e-4),
        ]
        regression = Pipeline(stages=stages).fit(training_data)
        return cls(
            regression,
            (label_stats["least"], label_stats["greatest"]),
            usual_categories,
        )

    def estimate(self, trips: DataFrame) -> DataFrame:
        """Add ``estimated_bcm``, which is 0 if there was no training data.

        A missing truck category is imputed with the truck's most common one. Any other null or
        unseen value has a zero coefficient, which corresponds to an average effect.
        """
        if self.regression is None:
            return trips.withColumn("estimated_bcm", F.lit(0.0))
        imputed = lookup_join(
            trips, self.usual_categories, ["truck_code"], "left"
        ).select(
            F.struct(*trips.columns).alias("trip"),
            F.coalesce("truck_category", "usual_category").alias("truck_category"),
            *FEATURES[1:],
        )
        log_min, log_max = map(F.lit, self.log_range)
        estimate = F.exp(F.greatest(log_min, F.least("prediction", log_max))).alias(
            "estimated_bcm"
        )
        return self.regression.transform(imputed).select("trip.*", estimate)


def backtest_and_fill(trips: DataFrame, test_start: date) -> DataFrame:
    """Train on trips before ``test_start``, then predict for later trips and those with no volume.

    ``role`` is ``test`` where the prediction can be compared with an actual volume, else ``fill``.
    ``trips`` is read several times and should be materialised.
    """
    date_col = F.col("operation_date")
    volume = F.col(VOLUME)
    role = F.when(volume.isNull(), "fill").when(
        (volume > 0) & (date_col >= test_start), "test"
    )
    trips_to_score = filter_not_null(trips.withColumn("role", role), "role")
    return VolumeModel.fit(trips.where(date_col < test_start)).estimate(trips_to_score)
