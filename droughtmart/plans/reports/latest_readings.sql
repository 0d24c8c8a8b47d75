SELECT (row_number() OVER (ORDER BY date_complete DESC, nom_station, id_releve DESC))::INTEGER AS rang,
    date_complete, nom_station, temperature_max, score_risque,
    if(score_risque < 25, 'Faible', if(score_risque < 50, 'Modéré', if(score_risque < 75, 'Élevé', 'Critique')))
        AS categorie_risque,
    count(*) OVER () AS nb_lignes
FROM fait_releves_climatiques
JOIN dim_temps USING (id_temps)
JOIN dim_station USING (id_station)
JOIN dim_region USING (id_region)
QUALIFY rang <= 10
ORDER BY rang
