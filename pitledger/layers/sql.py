"""Silver and Gold, stated a second time in DuckDB SQL. The tests compare the two."""

from pitledger.schema import DISTANCE, LABEL_COLUMNS, VOLUME


def date_sql(text: str) -> str:
    """The date of year-month-day text."""
    parts = rf"regexp_extract({text}, '^\s*(\d{{4}}(-\d\d?){{0,2}})(\s*$|[ T]\d)', 1) || '-1-1'"
    return f"try_cast(array_to_string(string_split({parts}, '-')[:3], '-') AS DATE)"


def instant_sql(text: str) -> str:
    """The UTC time of year-month-day text."""
    return rf"""CASE
        WHEN {date_sql(text)} IS NULL THEN NULL
        WHEN regexp_matches({text}, ':\d\d(\.\d+)?[+-]\d')
            THEN make_timestamp(epoch_us(try_cast(trim({text}) AS TIMESTAMPTZ)))
        WHEN contains({text}, ':') THEN try_cast(trim({text}) AS TIMESTAMP)
        ELSE {date_sql(text)} END"""


_TEXT_CLEANING_EXPRS = "coalesce(driver_name, 'UNKNOWN') AS driver_name, " + ", ".join(
    f"upper(trim({name}, ' ')) AS {name}" for name in LABEL_COLUMNS
)


def _cleaning_sql(table: str, operation_date: str, sample_updated_at: str) -> str:
    return f"""
    SELECT * REPLACE (
        {_TEXT_CLEANING_EXPRS}, {operation_date} AS operation_date, {sample_updated_at} AS sample_updated_at,
        make_timestamp(epoch_us(loaded_at)) AS loaded_at)
    FROM (SELECT DISTINCT * FROM {table})
    WHERE (production_volume_bcm < 0) IS NOT TRUE
    """


def silver_sql(table: str) -> str:
    """The Silver trips of a raw table whose dates are text."""
    return _cleaning_sql(
        table, date_sql("operation_date"), instant_sql("sample_updated_at")
    )


def _from_nanos(name: str) -> str:
    return f"make_timestamp(({name} - ({name} % 1000 + 1000) % 1000) // 1000)"


SILVER_TRIPS_SQL = silver_sql("bronze_trips")
SILVER_SNAPSHOTS_SQL = silver_sql("trip_snapshots")
SILVER_TRIPS_NANOS_SQL = _cleaning_sql(
    "nano_trips",
    f"{_from_nanos('operation_date')}::DATE",
    _from_nanos("sample_updated_at"),
)

# Opens a statement that reads the Silver trips as ``trips``.
WITH_TRIPS = f"WITH RECURSIVE trips AS MATERIALIZED ({SILVER_TRIPS_SQL})"
MONTH = "date_trunc('month', operation_date)::DATE"

REJECTED_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM bronze_trips WHERE production_volume_bcm < 0 GROUP BY ALL
"""


def _total(measure: str) -> str:
    """Figures are added as the decimals that were typed."""
    return f"sum({measure}::VARCHAR::DECIMAL(38, 12))::VARCHAR::DOUBLE"


def _mean_sql(measure: str) -> str:
    return f"{_total(measure)} / count({measure})"


_MEAN_LOAD = f"{_mean_sql(VOLUME)} AS avg_volume_per_trip"
_DISTANCE = f"{_total(DISTANCE)} AS total_distance_m"
_MARTS = {
    "shift": ("work_shift, material_group", f"{_MEAN_LOAD}, {_DISTANCE}"),
    "daily": ("material_group", f"{_MEAN_LOAD}, {_DISTANCE}"),
    "equipment": (
        "excavator_code, excavator_model",
        f"{_MEAN_LOAD}, count(DISTINCT truck_code) AS total_trucks_used",
    ),
    "route": (
        "loading_area, dumping_area, material_group",
        f"{_mean_sql(DISTANCE)} AS avg_hauling_distance_m, {_DISTANCE}",
    ),
    "supervisor": (
        "supervisor_name",
        "count(DISTINCT excavator_code) AS total_excavators, "
        "count(DISTINCT truck_code) AS total_trucks",
    ),
}
MART_NAMES = tuple(_MARTS)


def mart_sql(name: str, by: str = "") -> str:
    """One mart of ``trips``, with ``by`` as further leading group columns."""
    groups, measures = _MARTS[name]
    return f"""
    SELECT {by and by + ","} operation_date, {groups},
           {_total(VOLUME)} AS total_volume_bcm, count(*) AS total_trips, {measures}
    FROM trips GROUP BY ALL
    """


def union_all(statements) -> str:
    """The rows of all statements."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)


MART_SHIFT_SQL = WITH_TRIPS + mart_sql("shift")
MART_DAILY_SQL = WITH_TRIPS + mart_sql("daily")
MART_EQUIPMENT_SQL = WITH_TRIPS + mart_sql("equipment")
MART_ROUTE_SQL = WITH_TRIPS + mart_sql("route")
MART_SUPERVISOR_SQL = WITH_TRIPS + mart_sql("supervisor")

GOLD_MARTS_SQL = WITH_TRIPS + union_all(f"""
    SELECT '{name}' AS mart, operation_date, count(*) AS mart_rows,
           sum(total_trips)::BIGINT AS total_trips, sum(total_volume_bcm) AS total_volume_bcm
    FROM ({mart_sql(name)}) GROUP BY operation_date
    """ for name in MART_NAMES)

_METRIC_SOURCES = {
    ("silver", "rows_read"): "bronze_trips",
    ("silver", "rows_distinct"): "(SELECT DISTINCT * FROM bronze_trips)",
    ("silver", "rows_rejected"): f"({REJECTED_TRIPS_SQL})",
    ("silver", "rows_written"): "trips",
    ("gold", "rows_read"): "trips",
    **{("gold", f"{name}_rows"): f"({mart_sql(name)})" for name in MART_NAMES},
}
STAGE_METRICS_SQL = WITH_TRIPS + union_all(
    f"SELECT '{stage}' AS stage, '{metric}' AS metric, count(*) AS value FROM {rows}"
    for (stage, metric), rows in _METRIC_SOURCES.items()
)

SNAPSHOT_OVERWRITE_SQL = """
SELECT dt, count(*) AS row_count, count(DISTINCT trip_ref) AS tickets,
       sum(production_volume_bcm) AS volume_bcm
FROM (
    SELECT * FROM trip_snapshots WHERE dt < (SELECT max(dt) FROM trip_snapshots)
    UNION ALL BY NAME
    SELECT (SELECT max(dt) FROM trip_snapshots) AS dt, * FROM bronze_trips)
WHERE dt IS NOT NULL
GROUP BY dt
"""
