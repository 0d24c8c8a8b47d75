WITH months AS (
    SELECT zone_geo, year(horodatage)::SMALLINT AS annee, month(horodatage)::SMALLINT AS mois, count(*) AS nb_releves,
        list(temp_c ORDER BY temp_c) AS sorted
    FROM releves_meteo JOIN dim_station ON id_station = st_id
    WHERE horodatage IS NOT NULL AND temp_c BETWEEN -50 AND 60
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted),
    sorted[(5 * nb_releves + 99) // 100] AS p05, sorted[(50 * nb_releves + 99) // 100] AS p50,
    sorted[(95 * nb_releves + 99) // 100] AS p95, sorted[(99 * nb_releves + 99) // 100] AS p99
FROM months
