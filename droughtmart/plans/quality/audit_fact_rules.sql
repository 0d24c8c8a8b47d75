WITH checks AS (
    SELECT id_releve, unnest([
        ('range', 'temperature_max', temperature_max::VARCHAR, temperature_max NOT BETWEEN -50 AND 60),
        ('range', 'temperature_min', temperature_min::VARCHAR, temperature_min NOT BETWEEN -50 AND 60),
        ('range', 'temperature_moy', temperature_moy::VARCHAR, temperature_moy NOT BETWEEN -50 AND 60),
        ('range', 'humidite_moyenne', humidite_moyenne::VARCHAR, humidite_moyenne NOT BETWEEN 0 AND 100),
        ('range', 'precipitations_jour', precipitations_jour::VARCHAR, precipitations_jour < 0),
        ('range', 'wind_speed_max', wind_speed_max::VARCHAR, wind_speed_max < 0),
        ('range', 'radiation_solaire', radiation_solaire::VARCHAR, radiation_solaire < 0),
        ('range', 'idhc_30j', idhc_30j::VARCHAR, idhc_30j < 0),
        ('range', 'jours_sans_pluie', jours_sans_pluie::VARCHAR, jours_sans_pluie < 0),
        ('range', 'score_risque', score_risque::VARCHAR, score_risque NOT BETWEEN 0 AND 100),
        ('label', 'niveau_stress_hydrique', niveau_stress_hydrique,
            niveau_stress_hydrique NOT IN ('Normal', 'Modéré', 'Élevé', 'Critique')),
        ('label', 'qualite_donnee', qualite_donnee, qualite_donnee NOT IN ('Excellente', 'Bonne', 'Moyenne', 'Faible')),
        ('order', 'temperature_max', temperature_max::VARCHAR, temperature_max < temperature_min),
        ('order', 'temperature_moy', temperature_moy::VARCHAR,
            temperature_moy < temperature_min OR temperature_moy > temperature_max),
        ('warning', 'idhc_30j', idhc_30j::VARCHAR, idhc_30j > 500)
    ]) AS c
    FROM fait_releves_climatiques
)
SELECT id_releve, c[1] AS rule, c[2] AS column_name, c[3] AS bad_value FROM checks WHERE c[4]
