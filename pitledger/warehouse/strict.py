"""Fail-fast loading without row quarantine, for sites that prefer no data to partial data.

One invalid row leaves its table unchanged and aborts that run's load, like a failed transaction.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import chain, repeat, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.errors import ContractViolationError
from pitledger.layers.metrics import create_report_df
from pitledger.operators.columns import union_tables
from pitledger.schema import RUN_DATE
from pitledger.storage.lake import Lake
from pitledger.warehouse.base import Warehouse
from pitledger.warehouse.contracts import (
    TABLES,
    TableContract,
    count_contract_violations,
)

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "dt date, mart string, status string, table_rows bigint, table_trips bigint"
)


class ValidatedRuns:
    """The Gold marts of one or more runs, validated in a single job and ready to commit.

    Violation counts are written to the lake's ``broken_rules`` quarantine table.
    """

    def __init__(self, lake: Lake, run_dates: Sequence[date]):
        self._updates, violations = {}, {}
        for table in TABLES:
            validated_df = table.screen(
                lake.gold(table.mart.table).read_runs(run_dates)
            )
            self._updates[table.mart.name] = table.conform(validated_df)
            violations[table.mart.name] = count_contract_violations(
                validated_df, [RUN_DATE]
            )

        quarantine = lake.quarantine("broken_rules")
        quarantine.write_runs(union_tables(violations, "mart"), run_dates)
        # Safe to collect: one row per run, mart, rule and column, however many rows are invalid.
        self._broken = defaultdict(list)
        for mart, rule, col, count, run_date in sorted(
            quarantine.read_runs(run_dates).collect()
        ):
            self._broken[run_date, mart].append(f"{count} x {rule} in {col}")

    def sound_tables(self, run_date: date) -> list[TableContract]:
        """Return the tables that precede the run's first invalid mart in commit order."""
        return list(
            takewhile(lambda table: not self._broken[run_date, table.mart.name], TABLES)
        )

    def commit(self, warehouse: Warehouse, run_date: date) -> dict[str, dict[str, int]]:
        """Upsert the run's marts in order and return counts, raising at the first invalid mart."""
        valid_tables = self.sound_tables(run_date)
        run_filter = F.col(RUN_DATE) == run_date
        warehouse.create_missing(TABLES)
        counts = warehouse.upsert_in_order(
            [
                (table, self._updates[table.mart.name].where(run_filter))
                for table in valid_tables
            ]
        )
        if len(valid_tables) < len(TABLES):
            mart = TABLES[len(valid_tables)].mart.name
            raise ContractViolationError(mart, run_date, self._broken[run_date, mart])
        return counts


def load_run_strictly(
    lake: Lake, warehouse: Warehouse, run_date: date
) -> dict[str, dict[str, int]]:
    """Load one run's marts in order, failing at the first that violates its table's contract."""
    return ValidatedRuns(lake, [run_date]).commit(warehouse, run_date)


def load_runs_strictly(
    lake: Lake, warehouse: Warehouse, run_dates: Sequence[date]
) -> DataFrame:
    """Load the runs in date order and return each table's ``status`` and size after each run.

    The first invalid mart's table is ``rolled_back``, earlier tables are ``committed`` and later
    ones are ``skipped``. The violation is logged and loading continues with the next run.
    """
    if not run_dates:
        warehouse.create_missing(TABLES)
        return create_report_df(lake.spark, [], _REPORT_SCHEMA)

    runs = ValidatedRuns(lake, run_dates)
    report = []
    for run_date in sorted(run_dates):
        try:
            runs.commit(warehouse, run_date)
        except ContractViolationError as error:
            log.error("%s", error)
        sizes = {table.mart.name: warehouse.size(table) for table in TABLES}
        committed = ["committed"] * len(runs.sound_tables(run_date))
        statuses = chain(committed, ["rolled_back"], repeat("skipped"))
        report += [
            (run_date, mart, status, *sizes[mart])
            for mart, status in zip(sizes, statuses)
        ]
    return create_report_df(lake.spark, report, _REPORT_SCHEMA)
