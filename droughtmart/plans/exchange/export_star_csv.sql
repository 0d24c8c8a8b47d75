SELECT id_temps, id_station, id_region, temperature_max, temperature_moy, temperature_min, humidite_moyenne,
    precipitations_jour, wind_speed_max, radiation_solaire, idhc_30j, jours_sans_pluie, score_risque,
    nullif(niveau_stress_hydrique, '') AS niveau_stress_hydrique, flag_alerte_temperature,
    nullif(qualite_donnee, '') AS qualite_donnee, nullif(source_donnee, '') AS source_donnee
FROM fait_releves_climatiques
