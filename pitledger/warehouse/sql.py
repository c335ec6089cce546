"""The warehouse loads, stated a second time in DuckDB SQL. The tests compare the two."""

from pitledger.layers.sql import MART_NAMES, WITH_TRIPS, mart_sql, union_all

_AMOUNT = "DECIMAL(10, 2)"
_COMMON_MEASURES = {"total_volume_bcm": _AMOUNT, "total_trips": "INT"}

# Per mart: the given table, the limits of its key's texts, and the types of its last measures.
_TABLES = {
    "shift": (
        "wh_shift_production",
        {"work_shift": 50, "material_group": 100},
        {"avg_volume_per_trip": _AMOUNT, "total_distance_m": _AMOUNT},
    ),
    "daily": (
        "wh_daily_production",
        {"material_group": 100},
        {"avg_volume_per_trip": _AMOUNT, "total_distance_m": _AMOUNT},
    ),
    "equipment": (
        "wh_equipment_performance",
        {"excavator_code": 50},
        {"avg_volume_per_trip": _AMOUNT, "total_trucks_used": "INT"},
    ),
    "route": (
        "wh_route_summary",
        {"loading_area": 50, "dumping_area": 50, "material_group": 50},
        {"avg_hauling_distance_m": _AMOUNT, "total_distance_m": "BIGINT"},
    ),
    "supervisor": (
        "wh_supervisor_performance",
        {"supervisor_name": 100},
        {"total_excavators": "INT", "total_trucks": "INT"},
    ),
}


def key_columns_sql(name: str) -> str:
    """The key columns of a mart's table."""
    return ", ".join(["operation_date", *_TABLES[name][1]])


def _typed_measures(name: str) -> dict[str, str]:
    return {
        measure: f"try_cast(round(try_cast({measure} AS DECIMAL(38, 9)), "
        f"{2 if kind == _AMOUNT else 0}) AS {kind})"
        for measure, kind in (_COMMON_MEASURES | _TABLES[name][2]).items()
    }


def validated_mart_sql(name: str, by: str = "") -> str:
    """A mart of ``trips`` with the list of ``broken`` rules of each row."""
    key = key_columns_sql(name).split(", ")
    limits = _TABLES[name][1] | (
        {"excavator_model": 100} if name == "equipment" else {}
    )
    rules = {f"null_key:{column}": f"{column} IS NULL" for column in key}
    rules["repeated_key:*"] = (
        f"NOT ({' OR '.join(rules.values())}) "
        f"AND count(*) OVER (PARTITION BY {by and by + ','} {key_columns_sql(name)}) > 1"
    )
    rules |= {
        f"too_long:{column}": f"length({column}) > {most}"
        for column, most in limits.items()
    }
    rules |= {
        f"out_of_range:{measure}": f"{measure} IS NOT NULL AND {typed} IS NULL"
        for measure, typed in _typed_measures(name).items()
    }
    verdicts = ", ".join(
        f"if({broken}, '{rule}', NULL)" for rule, broken in rules.items()
    )
    return (
        f"SELECT *, list_distinct([{verdicts}]) AS broken FROM ({mart_sql(name, by)})"
    )


def valid_rows_sql(name: str, by: str = "") -> str:
    """The rows of a mart of ``trips`` that its table takes, in the table's types."""
    typed = ", ".join(
        f"{value} AS {measure}" for measure, value in _typed_measures(name).items()
    )
    return f"""
    SELECT * EXCLUDE (broken) REPLACE ({typed}) FROM ({validated_mart_sql(name, by)}) WHERE broken = []
    """


def upserted_sql(name: str) -> str:
    """A given table after the load of its mart of ``trips``, with each row's ``action``."""
    table = _TABLES[name][0]
    key = key_columns_sql(name)
    changes = ", ".join(
        f"u.{measure} AS {measure}" for measure in _typed_measures(name)
    )
    return f"""
    WITH u AS ({valid_rows_sql(name)})
    SELECT t.* REPLACE ({changes}), 'updated' AS action FROM {table} t JOIN u USING ({key})
    UNION ALL SELECT *, 'kept' FROM {table} ANTI JOIN u USING ({key})
    UNION ALL SELECT *, 'inserted' FROM u ANTI JOIN {table} USING ({key})
    """


def table_after_load_sql(name: str) -> str:
    """A given table after the load of its mart of ``trips``."""
    return f" SELECT * EXCLUDE (action) FROM ({upserted_sql(name)})"


UPSERT_SHIFT_SQL = WITH_TRIPS + table_after_load_sql("shift")
UPSERT_DAILY_SQL = WITH_TRIPS + table_after_load_sql("daily")
UPSERT_EQUIPMENT_SQL = WITH_TRIPS + table_after_load_sql("equipment")
UPSERT_ROUTE_SQL = WITH_TRIPS + table_after_load_sql("route")
UPSERT_SUPERVISOR_SQL = WITH_TRIPS + table_after_load_sql("supervisor")

CONTRACT_VIOLATIONS_SQL = WITH_TRIPS + union_all(f"""
    SELECT '{name}' AS mart, split_part(reason, ':', 1) AS rule,
           split_part(reason, ':', 2) AS column_name, count(*) AS bad_rows
    FROM (SELECT unnest(broken) AS reason FROM ({validated_mart_sql(name)})) GROUP BY reason
    """ for name in MART_NAMES)

_TOTALS = """
sum(total_trips)::BIGINT AS total_trips, sum(total_volume_bcm)::DECIMAL(20, 2) AS total_volume_bcm
"""

WAREHOUSE_LOAD_SQL = WITH_TRIPS + union_all(f"""
    SELECT '{name}' AS mart,
           count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated,
           count(*) FILTER (action = 'kept') AS kept,
           (SELECT count(*) FROM ({validated_mart_sql(name)}) WHERE broken <> []) AS quarantined,
           {_TOTALS}
    FROM ({upserted_sql(name)})
    """ for name in MART_NAMES)

DAILY_TOTALS_AFTER_LOAD_SQL = union_all(f"""
    SELECT '{name}' AS mart, operation_date, count(*) AS table_rows, {_TOTALS}
    FROM ({upserted_sql(name)}) GROUP BY operation_date
    """ for name in MART_NAMES)
WAREHOUSE_DATABASE_LOAD_SQL = WITH_TRIPS + DAILY_TOTALS_AFTER_LOAD_SQL

UPSERT_TRIPS_SQL = """
WITH keyed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at)
    FROM (SELECT DISTINCT * FROM trip_snapshots)
    QUALIFY trip_ref IS NOT NULL AND count(*) OVER (PARTITION BY dt, trip_ref) = 1),
t AS (SELECT * EXCLUDE (dt) FROM keyed WHERE dt = (SELECT min(dt) FROM trip_snapshots)),
u AS (SELECT * EXCLUDE (dt) FROM keyed WHERE dt = (SELECT max(dt) FROM trip_snapshots))
SELECT t.* REPLACE (
           u.production_volume_bcm AS production_volume_bcm,
           u.hauling_distance_m AS hauling_distance_m,
           u.sampling_status AS sampling_status,
           u.sample_updated_at AS sample_updated_at),
       'updated' AS action
FROM t JOIN u USING (trip_ref)
UNION ALL SELECT *, 'kept' FROM t ANTI JOIN u USING (trip_ref)
UNION ALL SELECT *, 'inserted' FROM u ANTI JOIN t USING (trip_ref)
"""
