WITH offered_stations AS (
    SELECT *,
        regexp_extract(upper(trim(code_station, ' ')), '^STN[ _-]+(\p{L}{3})[ _-]+([0-9]+)$', ['letters', 'digits'])
            AS parts,
        ltrim(parts['digits'], '0') AS number,
        if(
            parts['letters'] <> '', 'STN_' || parts['letters'] || '_' || repeat('0', 3 - length(number)) || number,
            code_station
        ) AS code
    FROM (
        SELECT 'dim_station' AS table_name, id_station AS row_id, * FROM dim_station
        UNION ALL BY NAME
        SELECT 'stations_livrees' AS table_name, id_ligne AS row_id, * FROM stations_livrees
    )
), checked AS (
    SELECT table_name, row_id, 'stations' AS dimension, code AS natural_key,
        CASE WHEN code || nom_station || ville || zone_geo || capteur_type IS NULL THEN 'required'
            WHEN length(code) > 20 OR length(nom_station) > 100 OR length(ville) > 50 OR length(zone_geo) > 50
                THEN 'length'
            WHEN altitude NOT BETWEEN -100 AND 5000 OR latitude NOT BETWEEN 21 AND 36
                OR longitude NOT BETWEEN -17 AND -1 THEN 'range'
            WHEN capteur_type NOT IN ('Digital', 'Analogique') THEN 'label' END AS broken
    FROM offered_stations
    UNION ALL
    SELECT 'dim_temps', id_temps, 'calendar', date_complete::VARCHAR,
        CASE WHEN length(jour_semaine) > 10 THEN 'length'
            WHEN annee NOT BETWEEN 2000 AND 2100 OR least(mois, jour, trimestre, semaine_annee) < 1
                OR mois > 12 OR jour > 31 OR trimestre > 4 OR semaine_annee > 53 THEN 'range'
            WHEN saison NOT IN ('Hiver', 'Printemps', 'Eté', 'Automne') THEN 'label' END
    FROM dim_temps
    UNION ALL
    SELECT 'dim_region', id_region, 'regions', zone_geo,
        CASE WHEN length(zone_geo) > 50 OR length(region_admin) > 100 OR length(principal_culture) > 50 THEN 'length'
            WHEN superficie_ha <= 0 THEN 'range'
            WHEN risque_secheresse NOT IN ('Faible', 'Moyen', 'Élevé') THEN 'label' END
    FROM dim_region
    UNION ALL
    SELECT 'dim_alerte', id_alerte, 'alerts', id_alerte::VARCHAR,
        CASE WHEN niveau_urgence NOT BETWEEN 0 AND 3 THEN 'range'
            WHEN type_precip NOT IN ('Pluie', 'Grêle', 'Neige', 'Aucune')
                OR severity_index NOT IN ('RAS', 'Jaune', 'Orange', 'Rouge')
                OR code_couleur NOT IN ('GREEN', 'YELLOW', 'ORANGE', 'RED') THEN 'label' END
    FROM dim_alerte
), dimensions AS (
    SELECT table_name, row_id, coalesce(broken, if(row_number() OVER claims = 1, 'stored', 'unique')) AS statut
    FROM checked
    WINDOW claims AS (PARTITION BY dimension, natural_key, broken ORDER BY table_name, row_id)
), kept AS (
    SELECT * FROM dimensions WHERE statut = 'stored'
)
SELECT * FROM dimensions
UNION ALL
SELECT 'fait_releves_climatiques', id_releve,
    CASE WHEN id_temps IS NULL OR id_station IS NULL OR id_region IS NULL OR source_donnee IS NULL THEN 'required'
        WHEN length(source_donnee) > 30 THEN 'length'
        WHEN least(temperature_max, temperature_moy, temperature_min) < -50
            OR greatest(temperature_max, temperature_moy, temperature_min) > 60
            OR least(humidite_moyenne, precipitations_jour, wind_speed_max, radiation_solaire) < 0
            OR least(idhc_30j, jours_sans_pluie, score_risque) < 0
            OR greatest(humidite_moyenne, score_risque) > 100 THEN 'range'
        WHEN niveau_stress_hydrique NOT IN ('Normal', 'Modéré', 'Élevé', 'Critique')
            OR qualite_donnee NOT IN ('Excellente', 'Bonne', 'Moyenne', 'Faible') THEN 'label'
        WHEN temperature_min > temperature_max OR temperature_min > temperature_moy
            OR temperature_moy > temperature_max THEN 'order'
        WHEN id_temps NOT IN (SELECT row_id FROM kept WHERE table_name = 'dim_temps')
            OR id_station NOT IN (SELECT row_id FROM kept WHERE table_name = 'dim_station')
            OR id_region NOT IN (SELECT row_id FROM kept WHERE table_name = 'dim_region')
            OR (id_alerte IS NOT NULL AND id_alerte NOT IN (SELECT row_id FROM kept WHERE table_name = 'dim_alerte'))
            THEN 'reference'
        ELSE 'stored' END
FROM fait_releves_climatiques
