"""The quality checks, stated a second time in DuckDB SQL. The tests compare the two."""

from pitledger.layers.sql import (
    MART_NAMES,
    WITH_TRIPS,
    date_sql,
    instant_sql,
    silver_sql,
    union_all,
)
from pitledger.schema import RAW_TRIP_TYPES, REQUIRED_COLUMNS
from pitledger.sources.sql import EXPORT_HEADERS_SQL, EXPORT_RECORDS_SQL, MARKERS_SQL
from pitledger.warehouse.sql import key_columns_sql, valid_rows_sql

SHEET_HEADER_CHECK_SQL = f"""
WITH facts AS (
    SELECT file_id, header, coalesce(records, 0) AS records,
           list_filter({sorted(REQUIRED_COLUMNS)},
                       lambda name: header IS NULL OR NOT list_contains(header, name)) AS lacking,
           nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
    FROM sheet_exports
    LEFT JOIN ({EXPORT_HEADERS_SQL}) USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS records FROM ({EXPORT_RECORDS_SQL}) GROUP BY file_id)
        USING (file_id))
SELECT file_id,
       CASE WHEN header IS NULL THEN 'no_header' WHEN lacking <> [] THEN 'missing_columns'
            WHEN records = 0 THEN 'no_records' ELSE 'ok' END AS status,
       records, coalesce(array_to_string(lacking, ','), '') AS missing_columns, copy_of
FROM facts
"""

SHEET_COLUMN_CENSUS_SQL = f"""
WITH named AS (
    SELECT file_id, unnest(list_distinct(header)) AS column_name FROM ({EXPORT_HEADERS_SQL})),
cells AS (
    SELECT file_id, column_name, header IS NOT NULL AS is_record,
           coalesce(cells[list_position(header, column_name)], '') AS cell
    FROM named LEFT JOIN ({EXPORT_RECORDS_SQL}) USING (file_id) WHERE column_name <> '')
SELECT column_name, count(DISTINCT file_id) AS files,
       count(*) FILTER (cell NOT IN ('', {MARKERS_SQL})) AS filled_cells,
       count(*) FILTER (is_record AND cell = '') AS empty_cells,
       count(*) FILTER (cell IN ({MARKERS_SQL})) AS marker_cells,
       filled_cells = 0 AS dropped
FROM cells GROUP BY column_name
"""

_TEXT_PROFILE = """
count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_rows,
max(length(value))::INT AS max_length
"""
_NO_TEXT_PROFILE = """
NULL::BIGINT AS blank_rows, NULL::BIGINT AS padded_rows, NULL::INT AS max_length
"""
BRONZE_COLUMN_PROFILE_SQL = union_all(f"""
    SELECT '{name}' AS column_name, count(*) - count(value) AS null_rows,
           count(DISTINCT value) AS distinct_values, coalesce(max(alike), 0) AS top_rows,
           {_TEXT_PROFILE if kind == "string" else _NO_TEXT_PROFILE}
    FROM (SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS alike
          FROM bronze_trips)
    """ for name, kind in RAW_TRIP_TYPES.items())

UNREADABLE_DATES_SQL = union_all(
    f"""
    SELECT '{name}' AS column_name, regexp_replace({name}, '[0-9]', '9', 'g') AS pattern,
           count(*) AS lost_rows, sum(production_volume_bcm) AS volume_bcm, min({name}) AS example
    FROM (SELECT DISTINCT * FROM bronze_trips)
    WHERE (production_volume_bcm < 0) IS NOT TRUE AND {name} IS NOT NULL AND {typed(name)} IS NULL
    GROUP BY pattern
    """
    for name, typed in {
        "operation_date": date_sql,
        "sample_updated_at": instant_sql,
    }.items()
)

DOUBLE_COUNTED_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT operation_date, sum(copies)::BIGINT AS trips, sum(copies - 1)::BIGINT AS hidden_repeats,
       sum((copies - 1) * coalesce(production_volume_bcm, 0)) AS hidden_volume_bcm,
       (sum(if(trip_ref IS NULL, 0, copies)) - count(DISTINCT trip_ref))::BIGINT AS repeated_tickets
FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL) GROUP BY operation_date
"""

LATEST_TRIP_ENTRIES_SQL = f"""{WITH_TRIPS}
SELECT trip_ref, count(*) OVER (PARTITION BY trip_ref) AS entries,
       sample_updated_at, sampling_status, production_volume_bcm
FROM trips WHERE trip_ref IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY trip_ref ORDER BY sample_updated_at DESC NULLS LAST,
    production_volume_bcm DESC NULLS LAST, sampling_status NULLS LAST)
"""

IMPOSSIBLE_TRUCK_CYCLES_SQL = f"""{WITH_TRIPS},
cycles AS (
    SELECT t.*, CASE
        WHEN EXISTS (
            FROM trips o WHERE o.truck_code = t.truck_code AND o.loaded_at = t.loaded_at
                AND o.trip_ref <> t.trip_ref) THEN 0
        ELSE epoch_us(n.loaded_at) - epoch_us(t.loaded_at) END AS gap
    FROM trips t
    ASOF LEFT JOIN trips n ON t.truck_code = n.truck_code AND t.loaded_at < n.loaded_at)
SELECT trip_ref, truck_code, loaded_at, hauling_distance_m, gap / 60e6 AS cycle_minutes,
       2 * hauling_distance_m * 3.6e6 / nullif(gap, 0) AS speed_kmh
FROM cycles WHERE gap = 0 OR speed_kmh > 60
"""

_FIRST_ENTRIES = """(
    SELECT min(entry_id) AS entry_id, * EXCLUDE (entry_id, entered_at) FROM trip_entries
    GROUP BY ALL)"""

ROSTERED_TRIP_SHIFTS_SQL = f"""
SELECT entry_id, t.site_id, loaded_at, t.operation_date, t.work_shift,
       r.operation_date AS rostered_date, r.work_shift AS rostered_shift,
       CASE WHEN r.site_id IS NULL THEN 'unplaced'
            WHEN t.operation_date <> rostered_date
                OR t.work_shift <> '' AND t.work_shift <> rostered_shift THEN 'differs'
            WHEN t.operation_date IS NULL OR coalesce(t.work_shift, '') = '' THEN 'recovered'
            ELSE 'agrees' END AS status
FROM ({silver_sql(_FIRST_ENTRIES)}) t
LEFT JOIN shift_roster r ON r.site_id = t.site_id
    AND epoch_us(starts_at) <= epoch_us(loaded_at) AND epoch_us(loaded_at) < epoch_us(ends_at)
QUALIFY 1 = row_number() OVER (
    PARTITION BY entry_id
    ORDER BY if(r.operation_date = t.operation_date, 1, 0)
        + if(r.work_shift = t.work_shift, 1, 0) DESC,
        starts_at DESC, r.operation_date DESC, r.work_shift)
"""

EQUIPMENT_MODEL_CONFLICTS_SQL = f"""{WITH_TRIPS},
used AS (FROM trips WHERE operation_date IS NOT NULL AND excavator_code IS NOT NULL),
usual AS (
    SELECT excavator_code, excavator_model AS usual_model
    FROM used WHERE excavator_model IS NOT NULL
    GROUP BY excavator_code, excavator_model
    QUALIFY row_number() OVER (PARTITION BY excavator_code ORDER BY count(*) DESC, usual_model) = 1)
SELECT operation_date, excavator_code, excavator_model, count(*) AS trips, usual_model
FROM used JOIN usual USING (excavator_code)
GROUP BY operation_date, excavator_code, excavator_model, usual_model
QUALIFY count(*) OVER (PARTITION BY operation_date, excavator_code) > 1
"""

_VARIANTS = union_all(f"""
    SELECT *, first_value(spelling) OVER (PARTITION BY plain_code ORDER BY trips DESC, spelling)
               AS usual_spelling
    FROM (
        SELECT '{name}' AS column_name, {name} AS spelling,
               upper(regexp_replace({name}, '[^A-Za-z0-9]', '', 'g')) AS plain_code,
               count(*) AS trips
        FROM trips GROUP BY {name})
    WHERE plain_code <> '' QUALIFY count(*) OVER (PARTITION BY plain_code) > 1
    """ for name in ("truck_code", "excavator_code"))
CODE_SPELLING_VARIANTS_SQL = WITH_TRIPS + _VARIANTS

REPAIRED_EQUIPMENT_MART_SQL = f"""{WITH_TRIPS},
variants AS MATERIALIZED ({_VARIANTS}),
respelt AS (
    SELECT operation_date, coalesce(e.usual_spelling, excavator_code) AS code, excavator_model,
           coalesce(t.usual_spelling, truck_code) AS truck, production_volume_bcm AS volume
    FROM trips
    LEFT JOIN variants e ON e.column_name = 'excavator_code' AND e.spelling = excavator_code
    LEFT JOIN variants t ON t.column_name = 'truck_code' AND t.spelling = truck_code),
usual AS (
    SELECT code, excavator_model AS model FROM respelt WHERE model IS NOT NULL GROUP BY code, model
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, model) = 1)
SELECT operation_date, code AS excavator_code, coalesce(model, excavator_model) AS excavator_model,
       sum(volume) AS total_volume_bcm, count(*) AS total_trips, avg(volume) AS avg_volume_per_trip,
       count(DISTINCT truck) AS total_trucks_used
FROM respelt LEFT JOIN usual USING (code) GROUP BY ALL
"""

# DuckDB's own edit distance counts bytes, so one edit is spelt out in characters.
DRIVER_NAME_CLUSTERS_SQL = f"""{WITH_TRIPS},
seen AS (
    SELECT upper(trim(driver_name, ' ')) AS name, truck_code, count(*) AS trips
    FROM trips WHERE name NOT IN ('', 'UNKNOWN') GROUP BY ALL),
names AS (SELECT name, sum(trips)::BIGINT AS trips FROM seen GROUP BY name),
pairs AS (
    SELECT a.name AS one, b.name AS other, unnest(range(length(a.name))) AS cut
    FROM seen a JOIN seen b USING (truck_code)),
edits AS (
    SELECT one, other FROM pairs
    WHERE left(one, cut) = left(other, cut)
      AND substr(one, cut + 2) IN (substr(other, cut + 1), substr(other, cut + 2))),
links AS MATERIALIZED (FROM edits UNION SELECT other, one FROM edits),
reached AS (
    SELECT name, name AS member FROM names
    UNION SELECT name, other FROM reached JOIN links ON member = one)
SELECT n.name, n.trips, first(m.name ORDER BY m.trips DESC, m.name) AS usual_name,
       count(*) AS cluster_names
FROM names n JOIN reached r USING (name) JOIN names m ON m.name = r.member GROUP BY ALL
"""

FILL_MISSING_DISTANCE_SQL = f"""{WITH_TRIPS},
donors AS (
    SELECT loading_area, dumping_area, operation_date AS source_date,
           avg(hauling_distance_m) AS filled_distance_m
    FROM trips WHERE hauling_distance_m > 0 GROUP BY ALL),
gaps AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM trips WHERE hauling_distance_m ISNULL)
SELECT trip_ref, operation_date, g.loading_area, g.dumping_area, source_date, filled_distance_m
FROM gaps g LEFT JOIN donors d ON d.loading_area = g.loading_area
    AND d.dumping_area = g.dumping_area AND source_date <= operation_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_date DESC) = 1
"""

ROUTE_DISTANCE_OUTLIERS_SQL = f"""{WITH_TRIPS},
centred AS (
    SELECT trip_ref, operation_date, loading_area, dumping_area, hauling_distance_m,
           median(hauling_distance_m) OVER (PARTITION BY loading_area, dumping_area) AS median_m
    FROM trips WHERE loading_area NOTNULL AND dumping_area NOTNULL AND hauling_distance_m NOTNULL)
SELECT *, median(abs(hauling_distance_m - median_m))
              OVER (PARTITION BY loading_area, dumping_area) AS mad_m
FROM centred QUALIFY abs(hauling_distance_m - median_m) > 5 * mad_m
"""

_LOADABLE_TRIPS = ", ".join(
    f"""(SELECT coalesce(sum(total_trips), 0)::BIGINT FROM ({valid_rows_sql(name)}) m
         WHERE m.operation_date = d.operation_date) AS {name}_trips"""
    for name in MART_NAMES
)
LAYER_RECONCILIATION_SQL = f"""{WITH_TRIPS}
SELECT d.*, {_LOADABLE_TRIPS}
FROM (
    SELECT {date_sql("operation_date")} AS operation_date, sum(copies)::BIGINT AS bronze_rows,
           sum(copies - 1)::BIGINT AS repeated_rows,
           count(*) FILTER (production_volume_bcm < 0) AS rejected_rows,
           count(*) - rejected_rows AS silver_rows
    FROM (SELECT *, count(*) AS copies FROM bronze_trips GROUP BY ALL) GROUP BY 1) d
"""

WAREHOUSE_DRIFT_SQL = f"""{WITH_TRIPS}
SELECT {key_columns_sql("route")},
       CASE WHEN m.loading_area IS NULL THEN 'stale' WHEN w.loading_area IS NULL THEN 'missing'
            ELSE 'changed' END AS status,
       w.total_trips AS stored_trips, m.total_trips AS current_trips,
       w.total_volume_bcm AS stored_volume_bcm, m.total_volume_bcm AS current_volume_bcm
FROM wh_route_summary w FULL JOIN ({valid_rows_sql("route")}) m USING ({key_columns_sql("route")})
WHERE status <> 'changed' OR w.total_trips IS DISTINCT FROM m.total_trips
   OR w.total_volume_bcm IS DISTINCT FROM m.total_volume_bcm
   OR w.avg_hauling_distance_m IS DISTINCT FROM m.avg_hauling_distance_m
   OR w.total_distance_m IS DISTINCT FROM m.total_distance_m
"""
