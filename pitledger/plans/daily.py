"""The daily pipeline: source sheets to Bronze, Silver, five Gold marts and the warehouse.

Stages share only the snapshots for their run date. Each is idempotent and overwrites its own
output, so it can be run alone, retried or rerun without losing or duplicating data.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count

from pitledger.concurrency import run_concurrently
from pitledger.errors import PitledgerError, StageFailedError, UnhealthySnapshotError
from pitledger.history import health
from pitledger.layers import bronze, gold, silver
from pitledger.sources.sheets import HEADER_ROW
from pitledger.storage.lake import Lake
from pitledger.storage.scratch import temporary_steps
from pitledger.warehouse.base import Warehouse
from pitledger.warehouse.load import load_run
from pitledger.warehouse.strict import load_run_strictly

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "load")
SOURCE_FORMATS = ("csv", "xlsx", "parquet")
HEALTH_POLICIES = ("report", "stop", "accept")

Counts = dict[str, int]


@dataclass
class DailyRun:
    """Runs the pipeline on a directory of sheets for one run date.

    Mart rows that violate their table contract are quarantined, or fail the load if ``strict``.
    ``on_failure`` is called once when a stage fails permanently; use it for alerting.

    Before the load, the snapshot is compared with the last healthy run. If it looks truncated or
    changed, ``if_unhealthy`` sets the policy: ``report`` logs it, calls ``on_unhealthy`` and loads
    it; ``stop`` aborts with the warehouse untouched; ``accept`` makes it the new baseline.
    """

    source: str
    lake: Lake
    warehouse: Warehouse
    run_date: date
    source_format: str = "csv"
    header_row: int = HEADER_ROW
    strict: bool = False
    retries: int = 3
    retry_delay: timedelta = timedelta(minutes=5)
    on_failure: Callable[[StageFailedError], None] | None = None
    if_unhealthy: str = "report"
    on_unhealthy: Callable[[UnhealthySnapshotError], None] | None = None

    def __post_init__(self):
        if self.source_format not in SOURCE_FORMATS:
            raise ValueError(
                f"the source format must be one of {', '.join(SOURCE_FORMATS)}"
            )
        if self.if_unhealthy not in HEALTH_POLICIES:
            raise ValueError(
                f"if_unhealthy must be one of {', '.join(HEALTH_POLICIES)}"
            )

    def run(self, resume: bool = False) -> dict[str, Counts]:
        """Run the stages in order and return their row counts. A failed stage aborts the run.

        With ``resume``, skip the stages that an interrupted run already completed.
        """
        finished = self.finished_stages() if resume else {}
        return {
            stage: finished[stage] if stage in finished else self.run_stage(stage)
            for stage in STAGES
        }

    def run_stage(self, stage: str) -> Counts:
        """Run one stage on the previous stage's output and return its row counts."""
        for stale_stage in reversed(STAGES[STAGES.index(stage) :]):
            self.lake.write_note(self.run_date, stale_stage, None)
        counts = self._with_retries(stage)
        self.lake.write_note(self.run_date, stage, counts)
        return counts

    def finished_stages(self) -> dict[str, Counts]:
        """Return row counts of the leading finished stages not invalidated by an upstream rerun."""
        finished = {}
        for stage in STAGES:
            if (counts := self.lake.read_note(self.run_date, stage)) is None:
                break
            finished[stage] = counts
        return finished

    def _ingest(self) -> Counts:
        if self.source_format == "parquet":
            return bronze.ingest_parquet(self.source, self.lake, self.run_date)
        ingest = (
            bronze.ingest_workbooks
            if self.source_format == "xlsx"
            else bronze.ingest_exports
        )
        return ingest(self.source, self.lake, self.run_date, self.header_row)

    def _clean(self) -> Counts:
        bronze_df = self.lake.bronze.read(self.run_date)
        counts, _ = run_concurrently(
            self.lake.spark,
            lambda: silver.publish(bronze_df, self.lake, self.run_date),
            lambda: silver.publish_rejected(bronze_df, self.lake, self.run_date),
        )
        return counts

    def _build_marts(self) -> Counts:
        return gold.publish(
            self.lake.silver.read(self.run_date), self.lake, self.run_date
        )

    def _guard_load(self) -> None:
        if alerts := health.check_run(
            self.lake, self.run_date, self.if_unhealthy == "accept"
        ):
            error = UnhealthySnapshotError(self.run_date, alerts)
            log.warning("%s", error)
            if self.on_unhealthy:
                self.on_unhealthy(error)
            if self.if_unhealthy == "stop":
                raise error

    def _load(self) -> Counts:
        self._guard_load()
        load = load_run_strictly if self.strict else load_run
        counts = load(self.lake, self.warehouse, self.run_date)
        return {
            f"{mart}_{name}": num_rows
            for mart in counts
            for name, num_rows in counts[mart].items()
        }

    def _with_retries(self, stage: str) -> Counts:
        """Run a stage with retries. A ``PitledgerError`` would recur, so it is not retried."""
        stage_fn = dict(
            zip(STAGES, (self._ingest, self._clean, self._build_marts, self._load))
        )[stage]
        for attempt in count(1):
            try:
                with temporary_steps():
                    return stage_fn()
            except Exception as error:
                if attempt > self.retries or isinstance(error, PitledgerError):
                    raise self._give_up(stage, attempt, error) from error
                log.warning(
                    "Stage %s of run %s will be retried: %s",
                    stage,
                    self.run_date,
                    error,
                )
                time.sleep(self.retry_delay.total_seconds())

    def _give_up(self, stage: str, attempts: int, cause: Exception) -> StageFailedError:
        failure = StageFailedError(stage, self.run_date, attempts)
        log.error("%s: %s", failure, cause)
        if self.on_failure:
            self.on_failure(failure)
        return failure
