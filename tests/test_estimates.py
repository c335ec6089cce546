"""Validate estimates against exact results or held-out trips."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitledger.catalogue import all_queries
from pitledger.concurrency import map_concurrently
from pitledger.estimates import audit, forecast, materials, sketches, volumes
from pitledger.estimates.segments import FEATURES
from pitledger.layers import silver
from pitledger.layers.sql import MONTH, WITH_TRIPS
from pitledger.schema import DISTANCE, ROUTE, VOLUME
from pitledger.tables import read_table
from tests.support.compare import assert_same_rows, rows, run_sql, values
from tests.support.odd_tables import generate_dirty_trips
from tests.support.trips import make_silver_trips, trip

QUERIES = all_queries(["estimates"])

# Start dates of the holdout periods for the models and the forecast, respectively.
LAST_MONTH = date(2026, 9, 1)
LAST_FORTNIGHT = date(2026, 9, 17)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def tables(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def trips(tables) -> pd.DataFrame:
    """Compute the reference Silver trips in DuckDB, filling null labels with a placeholder."""
    table = run_sql(f"{WITH_TRIPS} SELECT *, {MONTH} AS month FROM trips", tables)
    return with_named_nulls(table.to_pandas())


@pytest.fixture(scope="module")
def estimates(spark, tables) -> dict[str, pd.DataFrame]:
    """Run each estimate query and return the results keyed by query name."""
    results = map_concurrently(
        spark, lambda query: query(spark, tables).toPandas(), QUERIES.values()
    )
    return dict(zip(QUERIES, map(with_named_nulls, results)))


def with_named_nulls(frame: pd.DataFrame) -> pd.DataFrame:
    label_columns = ("material_group", "truck_category", "production_activity")
    return frame.fillna({name: "<null>" for name in label_columns if name in frame})


def before(trips: pd.DataFrame, cutoff: date) -> pd.DataFrame:
    dated_df = trips.dropna(subset="operation_date")
    return dated_df[dated_df.operation_date < cutoff]


class TestAccuracy:
    def test_fleet_counts_are_within_five_percent(self, estimates, trips):
        dated_df = trips.dropna(subset="month")
        periods = dict(list(dated_df.groupby(["material_group", "month"])))
        periods |= {
            (group, None): group_df
            for group, group_df in dated_df.groupby("material_group")
        }
        counts_df = estimates["approx_fleet_counts"]

        assert len(counts_df) == len(periods)
        for row in counts_df.itertuples():
            period_df = periods[row.material_group, row.month]
            assert row.trips == len(period_df)
            for name, column in sketches.FLEET_COLUMNS.items():
                assert getattr(row, name) == pytest.approx(
                    period_df[column].nunique(), 0.05, abs=2
                )

    def test_distance_quantile_rank_error_is_within_half_a_percent(
        self, estimates, trips
    ):
        groups = trips[trips[DISTANCE] > 0].groupby(["month", "material_group"])[
            DISTANCE
        ]
        result_df = estimates["approx_distance_quantiles"]

        assert len(result_df) == groups.ngroups
        for month, group, count, *quantiles in result_df.itertuples(index=False):
            distances = groups.get_group((month, group))
            assert count == len(distances)
            for probability, value in zip((0.5, 0.9, 0.99), quantiles):
                assert (distances < value).mean() <= probability + 0.005
                assert (distances <= value).mean() >= probability - 0.005

    def test_finds_all_frequent_routes_and_excludes_infrequent_ones(
        self, estimates, trips
    ):
        exact_counts = trips.groupby(list(ROUTE)).size()
        result_df = estimates["approx_busiest_routes"].set_index(list(ROUTE))

        assert set(
            exact_counts[exact_counts >= 0.005 * exact_counts.sum()].index
        ) <= set(result_df.index)
        assert exact_counts[result_df.index].min() >= 0.004 * exact_counts.sum()
        assert (
            result_df.estimated_trips - exact_counts[result_df.index]
        ).abs().max() <= 0.001 * exact_counts.sum()

    def test_audit_samples_five_tickets_per_stratum_without_bias(
        self, estimates, trips
    ):
        stratum_columns = ["month", "supervisor_name"]
        tickets_df = trips[[*stratum_columns, "trip_ref"]].dropna().drop_duplicates()
        by_stratum = tickets_df.groupby(stratum_columns).trip_ref
        tickets_df = tickets_df.assign(
            place=by_stratum.rank(), exact=by_stratum.transform("size")
        )
        sample_df = estimates["ticket_audit_sample"].merge(tickets_df, how="left")

        assert (
            sample_df.groupby(stratum_columns)
            .size()
            .equals(by_stratum.size().clip(upper=5))
        )
        assert (sample_df.tickets == sample_df.exact).all()
        assert sample_df.weight.sum() == pytest.approx(len(tickets_df))
        mean_relative_rank = ((sample_df.place - 0.5) / sample_df.tickets).mean()
        assert mean_relative_rank == pytest.approx(0.5, abs=1.5 / len(sample_df) ** 0.5)

    def test_volume_estimates_beat_truck_category_mean_baseline(self, estimates, trips):
        train_df = before(trips[trips[VOLUME] > 0], LAST_MONTH)
        result_df = estimates["volume_estimates"]
        holdout_df = result_df[result_df.role == "test"]
        means = holdout_df.truck_category.map(
            train_df.groupby("truck_category")[VOLUME].mean()
        )

        def mean_absolute_error(predictions: pd.Series) -> float:
            return (predictions - holdout_df[VOLUME]).abs().mean()

        max_error_ratio = 0.8 if len(train_df) >= 10_000 else 1.1
        baseline = means.fillna(train_df[VOLUME].mean())
        assert mean_absolute_error(
            holdout_df.estimated_bcm
        ) <= max_error_ratio * mean_absolute_error(baseline)
        assert sum(result_df.role == "fill") == trips[VOLUME].isna().sum()
        assert result_df.estimated_bcm.between(0, train_df[VOLUME].max()).all()

    def test_material_accuracy_is_comparable_to_activity_baseline(
        self, estimates, trips
    ):
        is_unlabelled = trips.material_group.isin(["<null>", ""])
        train_df = before(trips[~is_unlabelled], LAST_MONTH)
        mode_by_activity = train_df.groupby("production_activity").material_group.agg(
            lambda g: g.mode()[0]
        )
        result_df = estimates["material_group_estimates"]
        holdout_df = result_df[result_df.role == "test"]

        baseline_accuracy = (
            holdout_df.production_activity.map(mode_by_activity)
            == holdout_df.material_group
        ).mean()
        assert (
            holdout_df.estimated_group == holdout_df.material_group
        ).mean() >= baseline_accuracy - 0.02
        assert sum(result_df.role == "fill") == is_unlabelled.sum()
        assert set(result_df.estimated_group) <= set(train_df.material_group)

    def test_forecast_beats_mean_baseline_given_enough_trips(self, estimates, trips):
        train_df = before(trips[trips.loading_area.str.len() > 0], LAST_FORTNIGHT)
        training_days = (LAST_FORTNIGHT - train_df.operation_date.min()).days
        means = train_df.groupby("loading_area")[VOLUME].sum() / training_days
        result_df = estimates["production_forecast"]

        def sum_squared_errors(predictions: pd.Series) -> float:
            return ((predictions - result_df.actual_bcm) ** 2).sum()

        assert len(result_df) == 14 * len(means)
        assert np.allclose(result_df.baseline_bcm, result_df.loading_area.map(means))
        max_error_ratio = 1.0 if len(train_df) > 100_000 else 1.3
        assert sum_squared_errors(
            result_df.forecast_bcm
        ) < max_error_ratio * sum_squared_errors(result_df.baseline_bcm)

    def test_segments_explain_variance_in_truck_features(self, estimates, trips):
        valid_df = trips[(trips[VOLUME] > 0) & (trips[DISTANCE] > 0)].dropna(
            subset="month"
        )
        expected = [
            (
                code,
                len(group_df) / group_df.operation_date.nunique(),
                *group_df[[VOLUME, DISTANCE]].median(),
            )
            for code, group_df in valid_df.groupby("truck_code")
            if len(group_df) >= 10
        ]
        trucks_df = estimates["truck_segments"]
        assert_same_rows(
            list(trucks_df.drop(columns="segment").itertuples(index=False)), expected
        )

        features_df = trucks_df[list(FEATURES)]
        within_segment_variance = (
            features_df - features_df.groupby(trucks_df.segment).transform("mean")
        ).var()
        assert (within_segment_variance / features_df.var()).mean() <= 0.6
        assert set(trucks_df.segment) <= {0, 1, 2, 3}


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_handles_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables, query
):
    input_dirs = (odd_tables, empty_tables)
    edge_case_result, empty_result = map_concurrently(
        spark, lambda path: query(spark, path).toArrow(), input_dirs
    )
    assert edge_case_result.num_rows > 0 and empty_result.num_rows == 0
    assert edge_case_result.schema.types == empty_result.schema.types


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    area = F.when(row_id % 200 == 0, "BUSY").when(row_id % 260 == 1, "QUIET")
    trips_df = spark.range(400_000).select(
        F.coalesce(area, row_id.cast("string")).alias("loading_area"),
        F.lit("DUMP").alias("dumping_area"),
    )
    assert rows(sketches.find_frequent_routes(trips_df)) == [
        ("BUSY", "DUMP", pytest.approx(2000, abs=400))
    ]


def test_audit_sample_depends_on_seed_but_not_row_order(spark):
    trips = generate_dirty_trips(300)
    sample = rows(audit.sample_tickets(make_silver_trips(spark, trips)))
    assert sample == rows(
        audit.sample_tickets(make_silver_trips(spark, trips[::-1]).repartition(5))
    )
    assert sample != rows(audit.sample_tickets(make_silver_trips(spark, trips), seed=1))


def test_holdout_trips_do_not_leak_into_training(spark):
    cutoff = date(2026, 8, 1)
    train_trips = [
        trip(volume=10.0),
        trip(volume=40.0, truck_category="HUGE", truck_code="DT-9"),
    ]
    holdout_trips = [
        trip(volume=999.0, operation_date=str(cutoff), material_group="NEW")
    ] * 5
    trips_df = make_silver_trips(spark, train_trips * 3 + holdout_trips)
    assert set(
        values(materials.backtest_and_fill(trips_df, cutoff), "estimated_group")
    ) == {"ORE"}
    estimates = values(volumes.backtest_and_fill(trips_df, cutoff), "estimated_bcm")
    assert estimates == pytest.approx([10.0] * 5, rel=0.05)


def test_area_determines_material_only_when_activity_is_ambiguous(spark):
    def make_daily_trips(
        days: range, activity: str, area: str, group: str | None
    ) -> list[dict]:
        overrides = {
            "production_activity": activity,
            "dumping_area": area,
            "material_group": group,
        }
        return [trip(operation_date=f"2026-07-{day}", **overrides) for day in days]

    trips = [
        *make_daily_trips(range(1, 31), "GENERAL", "CRUSHER", "ORE"),
        *make_daily_trips(range(1, 29), "GENERAL", "DUMP", "OVERBURDEN"),
        *make_daily_trips(range(1, 2), "PIT CLEANING", "DUMP", "MUD"),
        *make_daily_trips(range(1, 2), "GENERAL", "DUMP", None),
        *make_daily_trips(range(1, 2), "PIT CLEANING", "DUMP", ""),
    ]
    imputed_df = materials.backtest_and_fill(
        make_silver_trips(spark, trips), date(2026, 8, 1)
    )
    assert rows(imputed_df, "production_activity", "estimated_group") == [
        ("GENERAL", "OVERBURDEN"),
        ("PIT CLEANING", "MUD"),
    ]


def test_forecast_learns_weekly_seasonality(spark):
    start = date(2026, 9, 7)
    days = [start - timedelta(days_ago) for days_ago in range(1, 85)]
    trips = [
        trip(volume=20.0 if day.isoweekday() == 7 else 100.0, operation_date=str(day))
        for day in days
    ]
    forecast_df = forecast.forecast_volumes(
        make_silver_trips(spark, trips), start, days=7
    )
    predictions = [
        volume for _, volume in rows(forecast_df, "operation_date", "forecast_bcm")
    ]
    assert predictions == pytest.approx([100] * 6 + [20], abs=8)
