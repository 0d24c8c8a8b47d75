SELECT nom_station, ville, zone_geo, date_complete, temperature_max, idhc_30j, jours_sans_pluie, score_risque,
    severity_index, code_couleur, 'URGENT' AS priorite
FROM fait_releves_climatiques
JOIN dim_temps USING (id_temps)
JOIN dim_station USING (id_station)
LEFT JOIN dim_alerte USING (id_alerte)
WHERE temperature_max > 40 OR idhc_30j > 100 OR score_risque > 75
ORDER BY score_risque DESC NULLS FIRST
