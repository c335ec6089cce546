"""DuckDB reference queries over the full dataset, used by tests to verify the streaming output."""

from pitledger.layers.sql import WITH_TRIPS, mart_sql
from pitledger.plans.sql import WITH_RUNS
from pitledger.warehouse.sql import key_columns_sql, valid_rows_sql

KEYED_SHIFT_PRODUCTION_SQL = f"""{WITH_TRIPS}
SELECT * FROM ({mart_sql("shift")})
WHERE operation_date IS NOT NULL AND work_shift IS NOT NULL AND material_group IS NOT NULL
"""

HOURLY_OUTPUT_SQL = f"""{WITH_TRIPS}
SELECT loading_area, date_trunc('hour', loaded_at) AS hour_start, count(*) AS trips,
       coalesce(sum(production_volume_bcm), 0) AS volume_bcm,
       coalesce(sum(production_volume_bcm) FILTER (material_group = 'ORE'), 0) AS ore_bcm
FROM trips WHERE loaded_at IS NOT NULL GROUP BY ALL
"""

OPEN_SAMPLES_SQL = f"""{WITH_TRIPS}
SELECT trip_ref, sampling_status, sample_updated_at AS open_since
FROM trips WHERE trip_ref NOTNULL AND sample_updated_at NOTNULL AND sampling_status NOTNULL
QUALIFY row_number() OVER (PARTITION BY trip_ref ORDER BY open_since DESC, sampling_status) = 1
    AND sampling_status IN ('PENDING', 'RESAMPLE')
"""

TRUCK_SESSIONS_SQL = f"""{WITH_TRIPS},
loadings AS (
    SELECT *, loaded_at > lag(loaded_at) OVER (PARTITION BY truck_code ORDER BY loaded_at)
                          + INTERVAL 60 MINUTE AS after_break
    FROM trips WHERE truck_code IS NOT NULL AND loaded_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY truck_code ORDER BY loaded_at)
                  AS spell
    FROM loadings)
SELECT truck_code, min(loaded_at) AS first_load, max(loaded_at) AS last_load, count(*) AS trips,
       coalesce(sum(production_volume_bcm), 0) AS volume_bcm
FROM numbered GROUP BY truck_code, spell
"""

NEWEST_ROUTE_FIGURES_SQL = f"""{WITH_RUNS}
SELECT * EXCLUDE (dt), dt AS last_run FROM ({valid_rows_sql("route", "dt")})
QUALIFY dt = max(dt) OVER (PARTITION BY {key_columns_sql("route")})
"""
