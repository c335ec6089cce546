"""The history jobs, stated a second time in DuckDB SQL. The tests compare the two."""

from pitledger.layers.sql import date_sql
from pitledger.plans.sql import WITH_RUNS
from pitledger.schema import TRIP_COLUMNS

_ALL_COLUMNS = ", ".join(TRIP_COLUMNS)

TRIP_VERSION_HISTORY_SQL = f"""{WITH_RUNS},
held AS (
    SELECT *, run - row_number() OVER (PARTITION BY {_ALL_COLUMNS} ORDER BY dt) AS stretch
    FROM (SELECT DISTINCT * FROM trip_snapshots) JOIN runs USING (dt))
SELECT * EXCLUDE (stretch) REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at)
FROM (
    SELECT {_ALL_COLUMNS}, stretch, min(dt) AS valid_from, last(next_dt ORDER BY dt) AS valid_to
    FROM held GROUP BY ALL)
"""

_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS all_{name}" for name in TRIP_COLUMNS
)
_CHANGED_COLUMNS = ", ".join(
    f"if(a.all_{name} IS DISTINCT FROM b.all_{name}, '{name}', NULL)"
    for name in sorted(TRIP_COLUMNS)
)
SNAPSHOT_CHANGES_SQL = f"""{WITH_RUNS},
tickets AS MATERIALIZED (
    SELECT dt, trip_ref, list_sort(list(DISTINCT to_json(({_ALL_COLUMNS})))) AS entries,
           {_VALUE_SETS}
    FROM trip_snapshots WHERE trip_ref IS NOT NULL GROUP BY dt, trip_ref),
b AS (SELECT t.* REPLACE (next_dt AS dt) FROM tickets t JOIN runs USING (dt) WHERE next_dt NOTNULL),
a AS (SELECT t.* FROM tickets t JOIN runs USING (dt) WHERE run > 1)
SELECT dt, trip_ref,
       CASE WHEN b.entries IS NULL THEN 'added' WHEN a.entries IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM a FULL JOIN b USING (dt, trip_ref)
WHERE a.entries IS DISTINCT FROM b.entries
"""

PRODUCTION_RESTATEMENTS_SQL = f"""{WITH_RUNS}
SELECT r.dt, operation_date, material_group, previous_dt,
       count(*) FILTER (t.dt = previous_dt) AS trips_before,
       count(*) FILTER (t.dt = r.dt) AS trips_after,
       coalesce(sum(production_volume_bcm) FILTER (t.dt = previous_dt), 0) AS volume_before_bcm,
       coalesce(sum(production_volume_bcm) FILTER (t.dt = r.dt), 0) AS volume_after_bcm
FROM runs r JOIN trips t ON t.dt BETWEEN previous_dt AND r.dt AND operation_date <= previous_dt
GROUP BY ALL
HAVING trips_before <> trips_after OR abs(volume_before_bcm - volume_after_bcm) > 0.005
"""

LATE_ENTRY_LAG_SQL = f"""
WITH first_seen AS (
    SELECT trip_ref, dt, min({date_sql("operation_date")}) AS dated
    FROM trip_snapshots WHERE trip_ref IS NOT NULL GROUP BY trip_ref, dt
    QUALIFY dt = min(dt) OVER (PARTITION BY trip_ref))
SELECT (dt - dated)::INT AS lag_days, count(*) AS tickets,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM first_seen WHERE dated IS NOT NULL AND dt > (SELECT min(dt) FROM trip_snapshots)
GROUP BY lag_days
"""

_RUN_METRICS_SQL = f"""
SELECT dt, count(*) AS row_count,
       count(*) FILTER (production_volume_bcm < 0) / count(*) AS rejected_share,
       count(*) FILTER (production_volume_bcm IS NULL) / count(*) AS unmeasured_share,
       count(*) FILTER ({date_sql("operation_date")} || work_shift || material_group
           || excavator_code || loading_area || dumping_area || supervisor_name IS NULL)
           / count(*) AS unkeyed_share,
       row_number() OVER (ORDER BY dt) AS run
FROM trip_snapshots GROUP BY dt
"""

SNAPSHOT_HEALTH_SQL = f"""
WITH RECURSIVE runs AS MATERIALIZED ({_RUN_METRICS_SQL}),
judged AS (
    SELECT 1::BIGINT AS run, '' AS alerts, 1::BIGINT AS healthy
    UNION ALL
    SELECT r.run, concat_ws(',',
               if(r.row_count < 0.95 * p.row_count, 'row_count', NULL),
               if(r.rejected_share > p.rejected_share + 0.01, 'rejected_share', NULL),
               if(r.unmeasured_share > p.unmeasured_share + 0.01, 'unmeasured_share', NULL),
               if(r.unkeyed_share > p.unkeyed_share + 0.01, 'unkeyed_share', NULL)) AS raised,
           if(raised = '', r.run, p.run)
    FROM judged JOIN runs r ON r.run = judged.run + 1 JOIN runs p ON p.run = judged.healthy)
SELECT * EXCLUDE (run, healthy) FROM runs JOIN judged USING (run)
"""
