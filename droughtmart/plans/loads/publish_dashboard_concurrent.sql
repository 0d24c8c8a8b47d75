SELECT date_complete, annee, mois, saison, nom_station, ville, s.zone_geo, region_admin,
    temperature_max, temperature_moy, humidite_moyenne, precipitations_jour, idhc_30j,
    if(idhc_30j < 50, 'Normal', if(idhc_30j <= 100, 'Modéré', 'Critique')) AS categorie_idhc,
    if(temperature_max > 45, 'Extrême', if(temperature_max > 40, 'Alerte', 'Normal')) AS statut_temperature,
    if(jours_sans_pluie > 20, 'Sécheresse sévère', if(jours_sans_pluie > 10, 'Sécheresse modérée', 'Normal'))
        AS statut_secheresse,
    severity_index, code_couleur, score_risque,
    if(score_risque < 25, 'Faible', if(score_risque < 50, 'Modéré', if(score_risque < 75, 'Élevé', 'Critique')))
        AS categorie_risque,
    niveau_stress_hydrique, qualite_donnee
FROM fait_releves_climatiques
JOIN dim_temps USING (id_temps)
JOIN dim_station s USING (id_station)
JOIN dim_region USING (id_region)
LEFT JOIN dim_alerte USING (id_alerte)
QUALIFY id_releve = max(id_releve) OVER (PARTITION BY date_complete, nom_station)
