WITH held (key_name, key_value) AS (
    SELECT 'station_day', id_station || '|' || id_temps FROM fait_releves_climatiques
    UNION ALL
    SELECT 'dashboard', date_complete || '|' || nom_station
    FROM fait_releves_climatiques
    JOIN dim_temps USING (id_temps) JOIN dim_station USING (id_station) JOIN dim_region USING (id_region)
    UNION ALL SELECT 'station_name', nom_station FROM dim_station
    UNION ALL SELECT 'delivered_code', code_station FROM stations_livrees WHERE code_station IS NOT NULL
)
SELECT key_name, key_value, count(*) AS nb_lignes FROM held GROUP BY ALL HAVING nb_lignes > 1
