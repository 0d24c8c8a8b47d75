WITH members AS (
    SELECT id_station, min(id_station) OVER same AS id_survivant
    FROM dim_station
    WINDOW same AS (PARTITION BY nom_station, ville, zone_geo)
    QUALIFY count(*) OVER same > 1
)
SELECT f.* REPLACE (coalesce(id_survivant, f.id_station) AS id_station), f.id_station AS id_station_origine
FROM fait_releves_climatiques f LEFT JOIN members m ON f.id_station = m.id_station
QUALIFY id_survivant IS NULL OR row_number() OVER (PARTITION BY id_survivant, id_temps ORDER BY id_releve DESC) = 1
