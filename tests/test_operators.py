from collections import defaultdict
from datetime import date
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitledger.layers.metrics import create_report_df as table
from pitledger.operators.components import connected_components
from pitledger.operators.joins import lookup_join, replace_values
from pitledger.operators.repeats import (
    count_duplicates,
    count_duplicates_clustered,
    deduplicate,
)
from pitledger.operators.running import (
    cumulative_distribution,
    quantile,
    rank_descending,
    add_running_total,
)
from pitledger.operators.runs import RunCalendar, collapse_runs
from pitledger.operators.upsert import screen, upsert
from tests.support.compare import assert_same_rows, rows, values


@pytest.fixture
def many_tasks(configure):
    """Keep small inputs spread across many partitions to simulate a large dataset."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.minPartitionNum", 8)


class TestRepeats:
    def test_nulls_and_signed_zeros_count_as_duplicates(self, spark):
        df = table(
            spark, [("a", None, 0.0), ("a", None, -0.0)], "k string, x string, y double"
        )
        assert rows(count_duplicates(df)) == [("a", None, 0.0, 2)]
        assert rows(count_duplicates(df, ["k"])) == [("a", 2)]

    def test_deduplicate_compares_unselected_columns(self, spark):
        pairs = [
            ("ab", None),
            (None, "ab"),
            ("a", "b"),
            ("b", "a"),
            ("ab", ""),
            ("", "ab"),
        ]
        df = table(
            spark, [(1, *pair) for pair in pairs * 2], "k int, `x.1` string, y string"
        )
        assert values(deduplicate(df, ["k"]), "k") == [1] * len(pairs)

    @pytest.mark.parametrize("key", [["k.1"], ["k.1", "x"], ["y"]], ids=str)
    @pytest.mark.parametrize("copies", [0, 1, 50])
    def test_clustering_preserves_rows_and_counts(
        self, spark, small_clusters, key, copies
    ):
        records = list(
            product(["a", "A", "a ", "", None], ["a", None], [0.0, -0.0, 1.5, None])
        )
        df = table(
            spark,
            (records + records[-1:] * copies) * copies,
            "k string, x string, y double",
        )
        df = df.withColumnRenamed("k", "k.1")
        assert rows(count_duplicates_clustered(df, key)) == rows(count_duplicates(df))


class TestJoins:
    def test_lookup_join_is_null_safe(self, spark):
        df = table(spark, [("a",), (None,), ("",), ("z",)], "k string")
        lookup_df = table(spark, [("a", 1), (None, 2), ("", 3)], "k string, n int")
        assert rows(lookup_join(df, lookup_df, ["k"])) == [("", 3), ("a", 1), (None, 2)]

    def test_replace_values_preserves_unmapped_values(self, spark):
        df = table(spark, [("a",), ("b",), (None,)], "k string")
        replacements = table(spark, [("a", "A")], "old string, new string")
        assert values(replace_values(df, "k", replacements), "k") == ["A", "b", None]


class TestUpsert:
    SCHEMA = "k string, model string, trips int"

    def test_overwrites_only_update_columns_even_with_nulls(self, spark):
        target = table(
            spark, [("a", "old", 5), ("b", "old", 7), ("n", None, 1)], self.SCHEMA
        )
        updates = table(
            spark, [("a", "new", None), ("c", "new", 3), ("n", "new", 2)], self.SCHEMA
        )
        assert rows(upsert(target, updates, ["k"], ["trips"])) == [
            ("a", "old", None, "updated"),
            ("b", "old", 7, "kept"),
            ("c", "new", 3, "inserted"),
            ("n", None, 2, "updated"),
        ]

    @pytest.mark.parametrize("column", ["k", "absent"])
    def test_rejects_key_or_unknown_update_columns(self, spark, column):
        empty_df = table(spark, [], self.SCHEMA)
        with pytest.raises(ValueError, match=column):
            upsert(empty_df, empty_df, ["k"], [column])

    def test_screen_flags_all_rows_with_duplicate_or_null_keys(self, spark):
        df = table(
            spark,
            [("a", 1), ("a", 2), ("", 3), (None, 4), (None, 5)],
            "k string, n int",
        )
        assert rows(screen(df, ["k"]), "n", "reasons") == [
            (1, ["repeated_key:*"]),
            (2, ["repeated_key:*"]),
            (3, []),
            (4, ["null_key:k"]),
            (5, ["null_key:k"]),
        ]


class TestRuns:
    DAYS = [date(2026, 6, 1), date(2026, 6, 3), date(2026, 6, 7)]

    def test_run_numbers_are_consecutive_across_date_gaps(self, spark):
        calendar = RunCalendar(self.DAYS)
        dates_df = table(spark, [(day,) for day in self.DAYS], "dt date")
        result_df = dates_df.select(
            "dt", calendar.date_of(calendar.number() - 1).alias("previous")
        )
        assert rows(result_df) == list(zip(self.DAYS, [None, *self.DAYS]))

    def test_collapse_keeps_initial_values_and_latest_updates_including_nulls(
        self, spark
    ):
        records = zip(self.DAYS, "aaa", [None, "x", "y"], [1, 2, None])
        df = table(spark, list(records), "dt date, k string, model string, trips int")
        collapsed_df = collapse_runs(df, ["k"], ["trips"])
        assert rows(collapsed_df) == [("a", None, None, self.DAYS[0], self.DAYS[-1])]


@pytest.mark.usefixtures("many_tasks")
class TestOrderedGroups:
    @pytest.fixture
    def groups(self) -> dict:
        rng = Random(0)
        sizes = {"hot": 500, None: 40, "pair": 2, "single": 1}
        return {
            key: [rng.randrange(-50, 200) / 4 for _ in range(n)]
            for key, n in sizes.items()
        }

    @pytest.fixture
    def given(self, spark, groups):
        records = [
            (key, *indexed_value)
            for key in groups
            for indexed_value in enumerate(groups[key])
        ]
        return table(spark, records, "k string, place int, x double")

    def test_running_totals_accumulate_across_partitions(self, given, groups):
        expected = [
            (key, position, running_total, sum(amounts))
            for key, amounts in groups.items()
            for position, running_total in enumerate(accumulate(amounts))
        ]
        totals = add_running_total(given, ["k"], ["place"], "x")
        assert_same_rows(rows(totals, "k", "place", "running", "total"), expected)

    def test_quantiles_are_exact(self, given, groups):
        probabilities = [0.0, 0.1, 0.5, 0.9, 1.0]
        quantiles = [
            quantile("x", p).alias(f"q{i}") for i, p in enumerate(probabilities)
        ]
        result_df = (
            cumulative_distribution(given, ["k"], "x").groupBy("k").agg(*quantiles)
        )
        expected = [(key, *np.quantile(groups[key], probabilities)) for key in groups]
        assert_same_rows(rows(result_df), expected)

    def test_ties_share_a_rank(self, given, groups):
        expected = [
            (key, x, 1 + sum(other > x for other in groups[key]))
            for key in groups
            for x in groups[key]
        ]
        ranked_df = rank_descending(given, ["k"], F.col("x"), "rank")
        assert_same_rows(rows(ranked_df, "k", "x", "rank"), expected)


class TestConnectedComponents:
    def members(self, edges) -> list[list]:
        nodes_by_component = defaultdict(list)
        for node, component in rows(connected_components(edges)):
            nodes_by_component[component].append(node)
        return sorted(nodes_by_component.values())

    @pytest.mark.usefixtures("many_tasks")
    @pytest.mark.parametrize("tasks", [1, 8])
    def test_finds_chain_star_cycle_and_self_loop_components(self, spark, tasks):
        chain = [(node, node + 1) for node in range(199)]
        star = [(200, node) for node in range(201, 500)]
        edges = [*chain, *star, (500, 501), (501, 502), (502, 500), (503, 503)]
        assert self.members(table(spark, edges, "a int, b int").repartition(tasks)) == [
            list(range(200)),
            list(range(200, 500)),
            [500, 501, 502],
            [503],
        ]

    def test_empty_graph_has_no_components(self, spark):
        assert self.members(table(spark, [], "a string, b string")) == []
