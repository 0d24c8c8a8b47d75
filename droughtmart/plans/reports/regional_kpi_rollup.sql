WITH levels AS (
    SELECT annee, mois, unnest(['zone', 'region', 'total']) AS niveau,
        unnest([region_admin, region_admin, '*']) AS region_admin, unnest([zone_geo, '*', '*']) AS zone_geo,
        id_station, idhc_30j, score_risque, temperature_max, jours_sans_pluie
    FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) JOIN dim_region USING (id_region)
)
SELECT annee, mois, niveau, region_admin, zone_geo, count(*) AS nb_faits, count(DISTINCT id_station) AS nb_stations,
    avg(idhc_30j) FILTER (idhc_30j >= 0) AS idhc_moyen,
    avg(score_risque) FILTER (score_risque BETWEEN 0 AND 100) AS score_moyen,
    max(temperature_max) FILTER (temperature_max BETWEEN -50 AND 60) AS record_chaleur,
    count(*) FILTER (temperature_max > 40 AND temperature_max <= 60) AS nb_chaleur,
    count(*) FILTER (jours_sans_pluie > 20) AS nb_secheresse
FROM levels
GROUP BY ALL
