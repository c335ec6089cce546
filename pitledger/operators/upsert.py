"""Keyed upsert and the row validation that precedes it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join

# Array column of 'rule:column' strings added by validation. It is empty for valid rows.
REJECTION_REASONS = "reasons"


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into ``target`` and return the result with each row's ``action``.

    Matched rows are ``updated``: ``update_columns`` are overwritten, even with nulls, and other
    columns are unchanged. New keys are ``inserted``, and all remaining rows are ``kept``.
    Keys must be non-null and unique on each side, which also prevents join skew; use
    :func:`screen` to find violations.
    """
    invalid_columns = set(update_columns) - (set(target.columns) - set(keys))
    if invalid_columns:
        raise ValueError(
            f"not a column outside the key: {', '.join(sorted(invalid_columns))}"
        )

    old = target.alias("old")
    new = updates.alias("new")
    in_target, in_updates = (
        F.col(f"{side}.{keys[0]}").isNotNull() for side in ("old", "new")
    )

    def merge_column(name: str) -> Column:
        use_new = in_updates if name in update_columns else ~in_target
        return (
            F.when(use_new, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    action = (
        F.when(~in_target, "inserted").when(in_updates, "updated").otherwise("kept")
    )
    join_condition = [F.col(f"old.{name}") == F.col(f"new.{name}") for name in keys]
    return old.join(new, join_condition, "full").select(
        *map(merge_column, target.columns), action.alias("action")
    )


def screen(
    df: DataFrame,
    keys: Sequence[str],
    rejection_rules: Mapping[str, Column] | None = None,
    *,
    keys_may_repeat: bool = True,
) -> DataFrame:
    """Add :data:`REJECTION_REASONS` for null keys, duplicate keys and matching ``rejection_rules``.

    All rows with a duplicate key are flagged, since there is no basis for preferring one.
    If ``df`` is already grouped by ``keys``, pass ``keys_may_repeat=False`` to avoid a shuffle.
    """
    checks = {f"null_key:{name}": F.isnull(name) for name in keys} | dict(
        rejection_rules or {}
    )
    if keys_may_repeat:
        key_counts = (
            filter_not_null(df, *keys)
            .groupBy(*keys)
            .agg(F.count("*").alias("_key_rows"))
        )
        df = lookup_join(df, key_counts.where(F.col("_key_rows") > 1), keys, "left")
        checks["repeated_key:*"] = F.col("_key_rows").isNotNull()
    reasons = [
        F.when(is_violated, reason).otherwise("")
        for reason, is_violated in checks.items()
    ]
    return df.withColumn(REJECTION_REASONS, F.array_remove(F.array(*reasons), "")).drop(
        "_key_rows"
    )


def is_loadable() -> Column:
    """Return a predicate for rows that passed every :func:`screen` check."""
    return F.size(REJECTION_REASONS) == 0
