"""The jobs over many runs, stated a second time in DuckDB SQL. The tests compare the two."""

from pitledger.layers.sql import (
    MART_NAMES,
    SILVER_SNAPSHOTS_SQL,
    SILVER_TRIPS_NANOS_SQL,
    SILVER_TRIPS_SQL,
    mart_sql,
    union_all,
)
from pitledger.warehouse.sql import key_columns_sql, valid_rows_sql, validated_mart_sql

# Opens a statement that reads the Silver trips of all runs as ``trips``, and the ``runs``.
WITH_RUNS = f"""
WITH trips AS MATERIALIZED ({SILVER_SNAPSHOTS_SQL}),
runs AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt, lead(dt) OVER (ORDER BY dt) AS next_dt,
           row_number() OVER (ORDER BY dt) AS run
    FROM (SELECT DISTINCT dt FROM trip_snapshots))
"""

RUN_HISTORY_REPLAY_SQL = f"""{WITH_RUNS}
SELECT * EXCLUDE (dt) REPLACE (first_value(excavator_model) OVER loads AS excavator_model),
       first_value(dt) OVER loads AS first_run, dt AS last_run
FROM ({valid_rows_sql("equipment", "dt")})
WINDOW loads AS (PARTITION BY operation_date, excavator_code ORDER BY dt)
QUALIFY lead(dt) OVER loads IS NULL
"""

_ALL_MART_ROWS = union_all(f"""
    SELECT {place} AS place, dt, to_json(({key_columns_sql(name)})) AS key, total_trips, broken
    FROM ({validated_mart_sql(name, "dt")})
    """ for place, name in enumerate(MART_NAMES, 1))
WAREHOUSE_STRICT_LOAD_SQL = f"""{WITH_RUNS},
mart_rows AS MATERIALIZED ({_ALL_MART_ROWS}),
outcomes AS (
    SELECT dt, place,
           CASE sign(place - (SELECT min(place) FROM mart_rows m
                              WHERE m.dt = r.dt AND broken <> []))
               WHEN 0 THEN 'rolled_back' WHEN 1 THEN 'skipped' ELSE 'committed' END AS status
    FROM (SELECT dt, unnest(range(1, 6)) AS place FROM runs) r),
loaded AS (SELECT * FROM mart_rows JOIN outcomes USING (dt, place) WHERE status = 'committed'),
stored AS (
    SELECT o.dt, o.place, l.key, arg_max(l.total_trips, l.dt) AS trips
    FROM outcomes o JOIN loaded l ON l.place = o.place AND l.dt <= o.dt GROUP BY ALL)
SELECT dt, {list(MART_NAMES)}[place] AS mart, status, count(key) AS table_rows,
       coalesce(sum(trips), 0)::BIGINT AS table_trips
FROM outcomes LEFT JOIN stored USING (dt, place) GROUP BY ALL
"""

MIXED_SNAPSHOT_BACKFILL_SQL = f"""
WITH trips AS (
    SELECT 'nano_trips' AS source, DATE '2026-05-31' AS run_date, * FROM ({SILVER_TRIPS_NANOS_SQL})
    UNION ALL SELECT 'trip_snapshots', dt, * EXCLUDE (dt) FROM ({SILVER_SNAPSHOTS_SQL})
    UNION ALL SELECT 'bronze_trips', DATE '2026-09-30', * FROM ({SILVER_TRIPS_SQL}))
{mart_sql("daily", "source, run_date")}
"""

INCREMENTAL_ROUTE_REFRESH_SQL = f"""{WITH_RUNS},
latest AS (SELECT * FROM runs WHERE next_dt IS NULL),
earlier AS (SELECT * EXCLUDE (dt) FROM trips WHERE dt = (SELECT previous_dt FROM latest)),
later AS (SELECT * EXCLUDE (dt) FROM trips WHERE dt = (SELECT dt FROM latest)),
differing AS (
    (FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier))
SELECT * EXCLUDE (dt),
       EXISTS (FROM differing d WHERE d.operation_date IS NOT DISTINCT FROM m.operation_date)
           AS refreshed
FROM ({mart_sql("route", "dt")}) m WHERE dt = (SELECT dt FROM latest)
"""

SNAPSHOT_RETENTION_SQL = f"""{WITH_RUNS},
last_held AS (SELECT max(dt) AS dt, * EXCLUDE (dt) FROM trip_snapshots GROUP BY ALL),
judged AS (SELECT dt, run > (SELECT count(*) FROM runs) - 3 AS kept FROM runs)
SELECT dt, if(kept, 'kept', 'expired') AS status,
       (SELECT count(*) FROM trip_snapshots s WHERE s.dt = r.dt AND kept) AS bronze_rows,
       (SELECT count(*) FROM trips s WHERE s.dt = r.dt AND kept) AS silver_rows,
       (SELECT count(*) FROM last_held s WHERE s.dt = r.dt AND NOT kept) AS archived_rows
FROM judged r
"""
