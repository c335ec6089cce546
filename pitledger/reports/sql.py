"""The reports, stated a second time in DuckDB SQL. The tests compare the two."""

from pitledger.layers.sql import MONTH, WITH_TRIPS

PRODUCTION_ROLLUP_SQL = f"""{WITH_TRIPS}
SELECT CASE grouping(month, material_group, work_shift)
           WHEN 0 THEN 'shift' WHEN 1 THEN 'material' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, material_group, work_shift, count(*) AS total_trips,
       sum(production_volume_bcm) AS total_volume_bcm,
       avg(production_volume_bcm) AS avg_volume_per_trip, count(DISTINCT truck_code) AS trucks
FROM (SELECT *, {MONTH} AS month FROM trips) GROUP BY ROLLUP (month, material_group, work_shift)
"""

PRODUCTION_TREND_SQL = f"""{WITH_TRIPS},
calendar AS (
    SELECT loading_area, unnest(generate_series(
        min(operation_date), max(operation_date), INTERVAL 1 DAY))::DATE AS operation_date
    FROM trips WHERE loading_area IS NOT NULL GROUP BY loading_area),
days AS (
    SELECT loading_area, operation_date, coalesce(sum(production_volume_bcm), 0) AS volume_bcm
    FROM calendar LEFT JOIN trips USING (loading_area, operation_date) GROUP BY ALL)
SELECT *,
       sum(volume_bcm) OVER (PARTITION BY loading_area, {MONTH} ORDER BY operation_date)
           AS month_to_date_bcm,
       avg(volume_bcm) OVER (PARTITION BY loading_area ORDER BY operation_date ROWS 6 PRECEDING)
           AS mean_7d_bcm,
       lag(volume_bcm, 7) OVER (PARTITION BY loading_area ORDER BY operation_date)
           AS week_before_bcm
FROM days
"""

STRIPPING_RATIO_SQL = f"""{WITH_TRIPS},
months AS (
    SELECT loading_area, {MONTH} AS month,
           coalesce(sum(production_volume_bcm) FILTER (material_group <> 'ORE'), 0) AS waste_bcm,
           coalesce(sum(production_volume_bcm) FILTER (material_group = 'ORE'), 0) AS ore_bcm
    FROM trips
    WHERE loading_area IS NOT NULL AND operation_date IS NOT NULL
      AND material_group IN ('ORE', 'OVERBURDEN', 'INTERBURDEN')
      AND production_activity IS DISTINCT FROM 'REHANDLE'
    GROUP BY ALL)
SELECT *, waste_bcm / nullif(ore_bcm, 0) AS ratio,
       sum(waste_bcm) OVER so_far / nullif(sum(ore_bcm) OVER so_far, 0) AS ratio_to_date
FROM months WINDOW so_far AS (PARTITION BY loading_area ORDER BY month)
"""

ROUTE_HAUL_EFFORT_SQL = f"""{WITH_TRIPS},
routes AS (
    SELECT loading_area, dumping_area, sum(production_volume_bcm) AS volume_bcm,
           sum(production_volume_bcm * hauling_distance_m) / 1000 AS effort_bcm_km
    FROM trips
    WHERE loading_area IS NOT NULL AND dumping_area IS NOT NULL
      AND production_volume_bcm > 0 AND hauling_distance_m > 0
    GROUP BY ALL)
SELECT *, 1000 * effort_bcm_km / volume_bcm AS weighted_distance_m,
       sum(effort_bcm_km) OVER (ORDER BY effort_bcm_km DESC, loading_area, dumping_area)
           / sum(effort_bcm_km) OVER () AS cumulative_share
FROM routes
"""

STOCKPILE_BALANCE_SQL = f"""{WITH_TRIPS},
dated AS (FROM trips WHERE operation_date IS NOT NULL),
stockpiles AS (
    SELECT dumping_area AS area FROM dated INTERSECT SELECT loading_area FROM dated),
movements AS (
    SELECT dumping_area AS area, production_volume_bcm AS inward, 0e0 AS outward, * FROM dated
    UNION ALL SELECT loading_area, 0, production_volume_bcm, * FROM dated),
days AS (
    SELECT area, material_group, operation_date,
           coalesce(sum(inward), 0) AS in_bcm, coalesce(sum(outward), 0) AS out_bcm
    FROM movements JOIN stockpiles USING (area) WHERE area <> '' GROUP BY ALL)
SELECT *, sum(in_bcm - out_bcm) OVER (PARTITION BY area, material_group ORDER BY operation_date)
              AS balance_bcm
FROM days
"""

TOP_EXCAVATORS_SQL = f"""{WITH_TRIPS},
output AS (
    SELECT {MONTH} AS month, material_group, excavator_code,
           coalesce(sum(production_volume_bcm), 0) AS volume_bcm, count(*) AS trips
    FROM trips WHERE operation_date NOTNULL AND material_group NOTNULL AND excavator_code NOTNULL
    GROUP BY ALL)
SELECT month, material_group,
       row_number() OVER (PARTITION BY month, material_group
                          ORDER BY volume_bcm DESC, excavator_code)::INT AS place,
       excavator_code, volume_bcm, trips,
       volume_bcm / nullif(sum(volume_bcm) OVER (PARTITION BY month, material_group), 0)
           AS volume_share
FROM output QUALIFY place <= 10
"""

EXCAVATOR_PEAK_HOUR_SQL = f"""{WITH_TRIPS},
periods AS (
    SELECT excavator_code, loaded_at AS peak_start,
           coalesce(sum(production_volume_bcm) OVER next_hour, 0) AS peak_bcm,
           count(*) OVER next_hour AS peak_trips
    FROM trips WHERE excavator_code IS NOT NULL AND loaded_at IS NOT NULL
    WINDOW next_hour AS (PARTITION BY excavator_code ORDER BY epoch_us(loaded_at)
                         RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING))
SELECT * FROM periods
QUALIFY row_number() OVER (PARTITION BY excavator_code ORDER BY peak_bcm DESC, peak_start) = 1
"""

EXCAVATOR_IDLE_SPELLS_SQL = f"""{WITH_TRIPS},
active AS (
    SELECT DISTINCT excavator_code, operation_date FROM trips
    WHERE excavator_code IS NOT NULL AND operation_date IS NOT NULL),
pauses AS (
    SELECT excavator_code, operation_date AS last_active,
           lead(operation_date) OVER (PARTITION BY excavator_code ORDER BY operation_date)
               AS next_active
    FROM active)
SELECT excavator_code, last_active, next_active, count(*)::INT AS idle_days
FROM pauses JOIN (SELECT DISTINCT operation_date FROM active)
    ON operation_date > last_active AND operation_date < next_active
GROUP BY ALL HAVING idle_days >= 3
"""

SHIFT_CHANGE_LOSSES_SQL = f"""{WITH_TRIPS},
loadings AS (
    SELECT *, (epoch_us(loaded_at) - epoch_us(operation_date)) / 60e6
              - CASE work_shift WHEN 'DAY' THEN 360 WHEN 'NIGHT' THEN 1080 END AS minute
    FROM trips WHERE excavator_code IS NOT NULL),
spans AS (
    SELECT operation_date, excavator_code, work_shift, min(minute) AS began, max(minute) AS ended
    FROM loadings WHERE minute BETWEEN 0 AND 720 GROUP BY ALL)
SELECT {MONTH} AS month, excavator_code, work_shift, count(*) AS shifts,
       avg(began) AS late_start_minutes, avg(720 - ended) AS early_finish_minutes,
       avg(ended - began) / 720 AS loading_share
FROM spans GROUP BY ALL
"""

TRUCK_UTILISATION_SQL = f"""{WITH_TRIPS},
used AS (
    SELECT *, {MONTH} AS month FROM trips WHERE operation_date NOTNULL AND truck_code NOTNULL),
months AS (SELECT month, count(DISTINCT operation_date) AS working_days FROM used GROUP BY month)
SELECT month, truck_code, count(*) AS trips, sum(production_volume_bcm) AS volume_bcm,
       sum(hauling_distance_m) AS distance_m, count(DISTINCT operation_date) AS active_days,
       count(DISTINCT operation_date || work_shift) AS shifts_worked,
       active_days / working_days AS utilisation
FROM used JOIN months USING (month) GROUP BY month, truck_code, working_days
"""

TRUCK_CYCLE_TIMES_SQL = f"""{WITH_TRIPS},
gaps AS (
    SELECT truck_code, loaded_at,
           (epoch_us(lead(loaded_at) OVER (PARTITION BY truck_code ORDER BY loaded_at))
            - epoch_us(loaded_at)) / 60e6 AS minutes
    FROM (SELECT DISTINCT truck_code, loaded_at FROM trips))
SELECT loading_area, dumping_area, count(*) AS cycles,
       avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
FROM trips JOIN gaps USING (truck_code, loaded_at) WHERE minutes <= 120 GROUP BY ALL
"""

SUPERVISOR_MONTHLY_SCORECARD_SQL = f"""{WITH_TRIPS}
SELECT *, rank() OVER (PARTITION BY month ORDER BY volume_bcm DESC)::INT AS volume_rank
FROM (
    SELECT {MONTH} AS month, supervisor_name, count(DISTINCT operation_date) AS days_worked,
           coalesce(sum(production_volume_bcm), 0) AS volume_bcm,
           coalesce(sum(production_volume_bcm) FILTER (work_shift = 'DAY'), 0) AS day_bcm,
           coalesce(sum(production_volume_bcm) FILTER (work_shift = 'NIGHT'), 0) AS night_bcm,
           count(DISTINCT excavator_code) AS excavators, count(DISTINCT truck_code) AS trucks
    FROM trips WHERE operation_date IS NOT NULL AND supervisor_name IS NOT NULL GROUP BY ALL)
"""

DRIVER_LOAD_INDEX_SQL = f"""{WITH_TRIPS}
SELECT driver_name, count(*) AS trips, sum(production_volume_bcm) AS volume_bcm,
       sum(usual) AS expected_bcm, volume_bcm / expected_bcm AS load_index
FROM (
    SELECT *, avg(production_volume_bcm) OVER (PARTITION BY truck_category, material_group) AS usual
    FROM trips WHERE production_volume_bcm > 0)
GROUP BY driver_name
"""

LOAD_SIZE_PERCENTILES_SQL = f"""{WITH_TRIPS}
SELECT truck_category, material_group, count(*) AS trips, quantile_cont(bcm, 0.1) AS p10_bcm,
       median(bcm) AS median_bcm, quantile_cont(bcm, 0.9) AS p90_bcm,
       count(*) FILTER (bcm < 0.75 * middle) AS underloaded,
       count(*) FILTER (bcm > 1.25 * middle) AS overloaded
FROM (
    SELECT *, production_volume_bcm AS bcm,
           median(production_volume_bcm) OVER (PARTITION BY truck_category, material_group)
               AS middle
    FROM trips WHERE production_volume_bcm > 0)
GROUP BY ALL
"""

SAMPLING_TURNAROUND_SQL = f"""{WITH_TRIPS},
waits AS (
    SELECT *, if(sample_updated_at >= loaded_at,
                 (epoch_us(sample_updated_at) - epoch_us(loaded_at)) / 3600e6, NULL) AS wait
    FROM trips)
SELECT material_code, sampling_status, count(*) AS trips,
       coalesce(sum(production_volume_bcm), 0) AS volume_bcm,
       volume_bcm / nullif(sum(volume_bcm) OVER (PARTITION BY material_code), 0) AS volume_share,
       count(wait) AS timed_trips, median(wait) AS median_hours, max(wait) AS max_hours
FROM waits GROUP BY material_code, sampling_status
"""
