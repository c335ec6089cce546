"""Generic upsert for stored tables, with configurable key and update columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from pitledger.operators.repeats import deduplicate
from pitledger.operators.upsert import REJECTION_REASONS, is_loadable, screen, upsert
from pitledger.storage.lake import Snapshots
from pitledger.storage.scratch import materialise
from pitledger.storage.versions import VersionedTable


def filter_uniquely_keyed_rows(
    df: DataFrame, key: Sequence[str], quarantine: Snapshots, run_date: date
) -> DataFrame:
    """Return distinct rows with a unique, non-null key, and quarantine the rest with reasons."""
    validated_df = screen(materialise(deduplicate(df)), key)
    quarantine.replace(validated_df.where(~is_loadable()), run_date)
    return validated_df.where(is_loadable()).drop(REJECTION_REASONS)


def apply_corrections(
    table: VersionedTable,
    updates: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> None:
    """Upsert the output of :func:`filter_uniquely_keyed_rows`, storing each row's last ``action``."""
    table.replace(upsert(table.read().drop("action"), updates, key, update_columns))
