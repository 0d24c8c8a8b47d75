WITH fed AS (
    SELECT st_id, horodatage::DATE AS date_complete, count(*) AS nb_releves
    FROM releves_meteo WHERE st_id IS NOT NULL AND horodatage IS NOT NULL GROUP BY ALL
)
SELECT st_id, date_complete, id_temps, code_station,
    if(id_station IS NULL, NULL, coalesce(r.id_region, 1)) AS id_region,
    id_station IS NOT NULL AND r.id_region IS NULL AS region_par_defaut, nb_releves
FROM fed
LEFT JOIN dim_temps USING (date_complete)
LEFT JOIN dim_station ON id_station = st_id
LEFT JOIN dim_region r USING (zone_geo)
