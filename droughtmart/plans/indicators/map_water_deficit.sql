WITH days AS (
    SELECT id_station, date_complete, idhc_30j
    FROM fait_releves_climatiques JOIN dim_temps USING (id_temps)
    QUALIFY id_releve = max(id_releve) OVER (PARTITION BY id_station, date_complete)
), grid AS (
    -- Every cell of the area in which stations may lie, with a margin of one degree.
    SELECT cellule_lat, unnest(range(-90, 1))::INTEGER AS cellule_lon
    FROM (SELECT unnest(range(100, 186))::INTEGER AS cellule_lat)
), distances AS (
    SELECT id_station, cellule_lat, cellule_lon,
        radians((cellule_lat + 0.5) / 5) AS lat, radians((cellule_lon + 0.5) / 5) AS lon,
        2 * 6371 * asin(sqrt(
            pow(sin((lat - radians(latitude)) / 2), 2)
            + cos(lat) * cos(radians(latitude)) * pow(sin((lon - radians(longitude)) / 2), 2)
        )) AS km
    FROM dim_station JOIN grid ON cellule_lat BETWEEN 5 * latitude - 5 AND 5 * latitude + 5
    WHERE latitude BETWEEN 21 AND 36 AND longitude BETWEEN -17 AND -1
), estimates AS (
    SELECT date_complete, cellule_lat, cellule_lon, count(*) AS nb_stations,
        sum(idhc_30j / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS idhc_estime,
        round(idhc_estime::DECIMAL(18, 10), 2) AS rounded
    FROM days JOIN distances USING (id_station)
    WHERE idhc_30j >= 0 AND km <= 30
    GROUP BY date_complete, cellule_lat, cellule_lon
)
SELECT * EXCLUDE (rounded), if(rounded < 50, 'Normal', if(rounded <= 100, 'Modéré', 'Critique')) AS categorie_idhc
FROM estimates
