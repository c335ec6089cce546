"""The haul network's jobs, stated a second time in DuckDB SQL. The tests compare the two."""

from pitledger.layers.sql import WITH_TRIPS

HAUL_NETWORKS_SQL = f"""{WITH_TRIPS},
legs AS (
    SELECT loading_area AS one, dumping_area AS other, count(*) AS trips
    FROM trips WHERE one <> '' AND other <> '' GROUP BY ALL),
links AS MATERIALIZED (SELECT one, other FROM legs UNION SELECT other, one FROM legs),
reached AS (
    SELECT one AS area, one AS member FROM links
    UNION SELECT area, other FROM reached JOIN links ON member = one)
SELECT area, min(member) AS network, count(*) AS network_areas, sum(trips)::BIGINT AS network_trips
FROM reached LEFT JOIN (SELECT one, sum(trips) AS trips FROM legs GROUP BY one) ON member = one
GROUP BY area
"""

SHORTEST_HAUL_CHAINS_SQL = f"""{WITH_TRIPS},
legs AS MATERIALIZED (
    SELECT loading_area, dumping_area, avg(hauling_distance_m) AS metres
    FROM trips
    WHERE hauling_distance_m > 0 AND loading_area NOT IN ('', dumping_area) AND dumping_area <> ''
    GROUP BY ALL),
best(origin, area, fewest_legs, shortest_m) USING KEY (origin, area) AS (
    SELECT DISTINCT loading_area, loading_area, 0, 0::DOUBLE
    FROM legs WHERE loading_area NOT IN (SELECT dumping_area FROM legs)
    UNION ALL
    SELECT origin, area, least(legs, known.fewest_legs), least(metres, known.shortest_m)
    FROM (
        SELECT origin, dumping_area AS area,
               min(fewest_legs + 1) AS legs, min(shortest_m + metres) AS metres
        FROM best JOIN legs ON best.area = loading_area GROUP BY origin, dumping_area)
    LEFT JOIN recurring.best known USING (origin, area)
    WHERE known.shortest_m IS NULL OR legs < known.fewest_legs OR metres < known.shortest_m)
SELECT * FROM best WHERE fewest_legs > 0
"""

STOCKPILE_ORIGIN_SHARES_SQL = f"""{WITH_TRIPS},
legs AS MATERIALIZED (
    SELECT loading_area, dumping_area, sum(production_volume_bcm)
               / sum(sum(production_volume_bcm)) OVER (PARTITION BY dumping_area) AS weight
    FROM trips
    WHERE material_group = 'ORE' AND production_volume_bcm > 0
      AND loading_area NOT IN ('', dumping_area) AND dumping_area <> ''
    GROUP BY loading_area, dumping_area),
arrivals AS (
    SELECT DISTINCT 0 AS step, loading_area AS area, loading_area AS origin, 1::DOUBLE AS share
    FROM legs WHERE loading_area NOT IN (SELECT dumping_area FROM legs)
    UNION ALL
    SELECT step + 1, dumping_area, origin, sum(share * weight)
    FROM arrivals JOIN legs ON area = loading_area WHERE step < 20 GROUP BY ALL)
SELECT area, origin, sum(share) AS share FROM arrivals WHERE step > 0 GROUP BY ALL
"""
