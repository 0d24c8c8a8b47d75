WITH slots AS (
    SELECT id_region, zone_geo, 'STN_' || upper(zone_geo[:3]) || '_' AS prefix, unnest([1, 2, 3]) AS slot
    FROM dim_region
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY id_region, slot) + (
        SELECT coalesce(max(try_cast(code_station[length(prefix) + 1:] AS BIGINT)), 0) FROM dim_station
        WHERE starts_with(code_station, prefix) AND regexp_full_match(code_station[length(prefix) + 1:], '[0-9]+')
    ) AS numero
    FROM slots
)
SELECT prefix || printf('%03d', numero) AS code_station, 'Station ' || zone_geo || ' ' || numero AS nom_station,
    zone_geo, numero
FROM numbered
