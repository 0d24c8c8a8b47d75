WITH weeks AS (
    SELECT zone_geo, date_trunc('week', date_complete)::DATE AS lundi, superficie_ha, population,
        count(DISTINCT id_station) AS nb_stations,
        count(DISTINCT id_station) FILTER (temperature_max > 40 OR idhc_30j > 100 OR score_risque > 75) AS nb_urgentes
    FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) JOIN dim_region USING (id_region)
    GROUP BY ALL
)
SELECT zone_geo, lundi, nb_stations, nb_urgentes, nb_urgentes / nb_stations AS taux_urgent,
    taux_urgent * superficie_ha AS hectares_exposes, taux_urgent * population AS population_exposee
FROM weeks
