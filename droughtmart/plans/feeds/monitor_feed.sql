SELECT recu_le::DATE AS date_reception, count(*) AS nb_releves,
    count(*) FILTER (st_id IS NULL OR horodatage IS NULL) AS nb_sans_cle,
    count(st_id) - count(id_station) AS nb_inconnus,
    count(*) FILTER (temp_c IS NULL OR hum_pct IS NULL OR wind_speed IS NULL) AS nb_incomplets,
    count(*) FILTER (temp_c NOT BETWEEN -50 AND 60 OR hum_pct NOT BETWEEN 0 AND 100 OR wind_speed < 0) AS nb_hors_plage,
    count(*) FILTER (recu_le > horodatage + INTERVAL 24 HOURS) AS nb_en_retard,
    count(*) FILTER (recu_le < horodatage) AS nb_en_avance,
    count(DISTINCT st_id) AS nb_stations
FROM releves_meteo LEFT JOIN dim_station ON id_station = st_id
GROUP BY ALL
