"""Build SCD Type 2 row versions from full snapshots and derive a change log from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.operators.columns import quoted, filter_not_null
from pitledger.operators.joins import lookup_join
from pitledger.operators.runs import RunCalendar
from pitledger.schema import RUN_DATE

VALIDITY_COLUMNS = ("valid_from", "valid_to")

_RUNS_PER_WORD = 64


def build_version_history(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return one version per distinct raw row and interval of consecutive runs containing it.

    ``valid_from`` is the interval's first run. ``valid_to`` is the run after its last, or null if
    the version is current. Each row's runs are aggregated into a bitmap, so the snapshots are
    shuffled only once.
    """
    value_columns = [quoted(name) for name in snapshots.columns if name != RUN_DATE]
    sentinel_run = len(calendar.dates) + 1

    def word_index(run: Column) -> Column:
        return (run / _RUNS_PER_WORD).cast("int")

    def presence_bit(run: Column) -> Column:
        return F.getbit(F.get("_held", word_index(run)), run % _RUNS_PER_WORD)

    run = F.col("_run")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), run % _RUNS_PER_WORD
    )
    bitmap_words = [
        F.bit_or(F.when(word_index(run) == index, bit_mask).otherwise(0))
        for index in range(sentinel_run // _RUNS_PER_WORD + 1)
    ]
    run_numbers = F.sequence(F.lit(1), F.lit(sentinel_run))
    intervals = F.zip_with(
        F.filter(run_numbers, lambda run: presence_bit(run) > presence_bit(run - 1)),
        F.filter(run_numbers, lambda run: presence_bit(run) < presence_bit(run - 1)),
        lambda start, end: F.struct(calendar.date_of(start), calendar.date_of(end)),
    )
    return (
        snapshots.withColumn("_run", calendar.number())
        .groupBy(*value_columns)
        .agg(F.array(*bitmap_words).alias("_held"))
        .select(*value_columns, F.inline(intervals).alias(*VALIDITY_COLUMNS))
    )


def get_rows_as_of(history: DataFrame, run_date: Column) -> DataFrame:
    """Return the distinct rows valid at ``run_date`` from :func:`build_version_history` output."""
    return history.where(
        (F.col("valid_from") <= run_date) & _is_valid_after(run_date)
    ).drop(*VALIDITY_COLUMNS)


def build_change_log(history: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the tickets ``added``, ``changed`` or ``removed`` in each run after the first.

    The change type is derived from the ticket's number of valid versions before and after the
    run. For a changed ticket, ``changed_columns`` lists the columns whose set of values differs.
    ``history`` is read twice, so it should be materialised.
    """
    versions = filter_not_null(history, "trip_ref")
    cumulative_window = Window.partitionBy("trip_ref").orderBy(RUN_DATE)
    valid_count = F.col("valid")
    count_delta = F.col("gained")
    change_type = (
        F.when(valid_count == count_delta, "added")
        .when(valid_count == 0, "removed")
        .otherwise("changed")
    )
    changes = (
        versions.unpivot("trip_ref", list(VALIDITY_COLUMNS), "bound", RUN_DATE)
        .where(F.col(RUN_DATE).isNotNull())
        .groupBy(RUN_DATE, "trip_ref")
        .agg(
            F.sum(F.when(F.col("bound") == "valid_from", 1).otherwise(-1)).alias(
                "gained"
            )
        )
        .withColumn("valid", F.sum(count_delta).over(cumulative_window))
        .where(calendar.number() > 1)
        .select(RUN_DATE, "trip_ref", change_type.alias("change"))
    )
    is_changed = F.col("change") == "changed"
    updates = _with_changed_columns(changes.where(is_changed), versions)
    return changes.where(~is_changed).unionByName(updates, allowMissingColumns=True)


def _with_changed_columns(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``changed_columns``, listing the columns whose values differ before and after the run.

    A ticket can have any number of rows, so values are grouped rather than collected into arrays.
    """
    run_date = F.col(RUN_DATE)
    valid_before = F.col("_before")
    valid_after = F.col("_after")
    value_columns = [
        name for name in versions.columns if name not in ("trip_ref", *VALIDITY_COLUMNS)
    ]
    dtypes = dict(versions.dtypes)
    unpivoted = (
        lookup_join(versions, changes, ["trip_ref"])
        .where(
            (F.col("valid_from") <= run_date) & _is_valid_after(F.date_sub(run_date, 1))
        )
        .select(
            *changes.columns,
            (F.col("valid_from") < run_date).alias("_before"),
            _is_valid_after(run_date).alias("_after"),
            *(_to_canonical_string(name, dtypes[name]) for name in value_columns),
        )
        .unpivot([*changes.columns, "_before", "_after"], None, "name", "value")
    )
    changed_columns = F.collect_set(F.when(valid_before != valid_after, F.col("name")))
    return (
        unpivoted.groupBy(*changes.columns, "name", "value")
        .agg(
            F.bool_or(valid_before).alias("_before"),
            F.bool_or(valid_after).alias("_after"),
        )
        .groupBy(*changes.columns)
        .agg(F.array_join(F.sort_array(changed_columns), ",").alias("changed_columns"))
    )


def _is_valid_after(day: Column) -> Column:
    return F.isnull("valid_to") | (F.col("valid_to") > day)


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Cast a column to strings that are equal if and only if the original values are.

    Timestamps use epoch microseconds because local times can be ambiguous.
    """
    value = F.unix_micros(quoted(name)) if dtype == "timestamp" else F.col(quoted(name))
    return value.cast("string").alias(name)
