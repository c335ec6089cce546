"""Custom exceptions raised by Pitledger jobs."""

from collections.abc import Sequence
from datetime import date


class PitledgerError(Exception):
    """Base class for all Pitledger exceptions."""


class InvalidInputError(PitledgerError):
    """The source sheets can't be converted into a snapshot."""


class MissingColumnsError(PitledgerError):
    """A snapshot is missing columns required by a job."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"the snapshot lacks these columns: {', '.join(columns)}")
        self.columns = list(columns)


class IncompleteDataError(PitledgerError):
    """A stored snapshot or table is missing or only partially written."""


class UnhealthySnapshotError(PitledgerError):
    """A snapshot appears truncated or has drifted from the last healthy snapshot."""

    def __init__(self, run_date: date, alerts: Sequence[str]):
        super().__init__(
            f"the snapshot of run {run_date} is out of line in {', '.join(alerts)}"
        )
        self.run_date = run_date
        self.alerts = list(alerts)


class ContractViolationError(PitledgerError):
    """A strict load found mart rows that violate the target table's contract."""

    def __init__(self, mart: str, run_date: date, rules: Sequence[str]):
        super().__init__(
            f"table {mart} of run {run_date} was rolled back: {', '.join(rules)}"
        )
        self.mart = mart
        self.run_date = run_date


class StageFailedError(PitledgerError):
    """A stage of the daily run failed after exhausting its retries."""

    def __init__(self, stage: str, run_date: date, attempts: int):
        super().__init__(
            f"stage {stage} of run {run_date} failed after {attempts} attempt(s)"
        )
        self.stage = stage
        self.run_date = run_date
