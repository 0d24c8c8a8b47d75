SELECT zone_geo, time_bucket(INTERVAL 6 HOURS, horodatage) - to_hours(back) AS debut, count(*) AS nb_releves,
    count(*) FILTER (temp_c > 40) AS nb_chauds, max(temp_c) AS temperature_max, avg(temp_c) AS temperature_moy
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM releves_meteo) JOIN dim_station ON id_station = st_id
WHERE horodatage IS NOT NULL AND temp_c BETWEEN -50 AND 60
GROUP BY ALL
