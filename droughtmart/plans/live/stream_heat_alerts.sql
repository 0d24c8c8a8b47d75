SELECT id_station, date_complete, unnest(if(peak > 45, ['Alerte', 'Extrême'], ['Alerte'])) AS statut_temperature,
    nom_station, zone_geo
FROM (
    SELECT st_id AS id_station, horodatage::DATE AS date_complete, max(temp_c) AS peak
    FROM releves_meteo WHERE horodatage IS NOT NULL AND temp_c <= 60 GROUP BY ALL
)
JOIN dim_station USING (id_station)
WHERE peak > 40
