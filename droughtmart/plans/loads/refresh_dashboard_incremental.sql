SELECT annee, mois,
    count(*) FILTER (date_chargement IS NULL OR date_chargement < TIMESTAMP '2024-09-10') AS nb_avant,
    count(*) AS nb_apres,
    count(*) FILTER (score_risque IS NULL OR score_risque >= 75) AS nb_critiques,
    nb_apres > nb_avant AS reecrit
FROM fait_releves_climatiques
JOIN dim_temps USING (id_temps)
JOIN dim_station USING (id_station)
JOIN dim_region USING (id_region)
GROUP BY annee, mois
