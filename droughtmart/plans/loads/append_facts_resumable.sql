WITH fields AS (
    SELECT id_ligne, column_name, bad_value, nullif(trim(bad_value, ' '), '') AS bare,
        CASE WHEN column_name = 'flag_alerte_temperature' THEN 'flag'
             WHEN column_name IN ('niveau_stress_hydrique', 'qualite_donnee', 'source_donnee') THEN 'text'
             ELSE 'number' END AS kind,
        CASE WHEN column_name IN ('precipitations_jour', 'wind_speed_max') THEN try_cast(bare AS DECIMAL(6, 2))
             WHEN column_name = 'radiation_solaire' THEN try_cast(bare AS DECIMAL(7, 2))
             WHEN column_name = 'idhc_30j' THEN try_cast(bare AS DECIMAL(8, 2))
             WHEN column_name = 'jours_sans_pluie' THEN try_cast(try_cast(bare AS DECIMAL(18, 0)) AS INTEGER)
             ELSE try_cast(try_cast(bare AS DECIMAL(18, 2)) AS DECIMAL(5, 2)) END AS number,
        CASE WHEN bare IS NULL THEN NULL
             WHEN kind = 'text' THEN if(length(bare) > if(column_name = 'source_donnee', 30, 20), 'length', NULL)
             WHEN kind = 'flag' THEN if(lower(bare) IN ('true', 'false'), NULL, 'format')
             WHEN bare = 'NaN' THEN NULL
             WHEN NOT regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'format'
             WHEN number IS NULL THEN 'overflow' END AS rule
    FROM (
        UNPIVOT (SELECT * EXCLUDE (recu_le, id_temps, id_station, id_region) FROM faits_livres)
        ON COLUMNS(* EXCLUDE (id_ligne)) INTO NAME column_name VALUE bad_value
    )
), typed AS (
    SELECT id_ligne, recu_le, id_temps, id_station, id_region,
        max(number) FILTER (column_name = 'temperature_max')::DECIMAL(5, 2) AS temperature_max,
        max(number) FILTER (column_name = 'temperature_moy')::DECIMAL(5, 2) AS temperature_moy,
        max(number) FILTER (column_name = 'temperature_min')::DECIMAL(5, 2) AS temperature_min,
        max(number) FILTER (column_name = 'humidite_moyenne')::DECIMAL(5, 2) AS humidite_moyenne,
        max(number) FILTER (column_name = 'precipitations_jour')::DECIMAL(6, 2) AS precipitations_jour,
        max(number) FILTER (column_name = 'wind_speed_max')::DECIMAL(6, 2) AS wind_speed_max,
        max(number) FILTER (column_name = 'radiation_solaire')::DECIMAL(7, 2) AS radiation_solaire,
        max(number) FILTER (column_name = 'idhc_30j')::DECIMAL(8, 2) AS idhc_30j,
        max(number) FILTER (column_name = 'jours_sans_pluie')::INTEGER AS jours_sans_pluie,
        max(number) FILTER (column_name = 'score_risque')::DECIMAL(5, 2) AS score_risque,
        max(bare) FILTER (column_name = 'niveau_stress_hydrique') AS niveau_stress_hydrique,
        max(lower(bare) = 'true') FILTER (column_name = 'flag_alerte_temperature') AS flag_alerte_temperature,
        max(bare) FILTER (column_name = 'qualite_donnee') AS qualite_donnee,
        max(bare) FILTER (column_name = 'source_donnee') AS source_donnee
    FROM (SELECT id_ligne, recu_le, id_temps, id_station, id_region FROM faits_livres)
    LEFT JOIN fields USING (id_ligne)
    GROUP BY id_ligne, recu_le, id_temps, id_station, id_region
    HAVING count(rule) = 0
), well_formed AS (
    SELECT * FROM typed
    WHERE id_temps IN (SELECT id_temps FROM dim_temps)
        AND id_station IN (SELECT id_station FROM dim_station)
        AND id_region IN (SELECT id_region FROM dim_region)
        AND source_donnee IS NOT NULL
        AND coalesce(niveau_stress_hydrique IN ('Normal', 'Modéré', 'Élevé', 'Critique'), true)
        AND coalesce(qualite_donnee IN ('Excellente', 'Bonne', 'Moyenne', 'Faible'), true)
), sound AS (
    SELECT * FROM well_formed
    WHERE coalesce(
        least(temperature_max, temperature_moy, temperature_min) >= -50
        AND greatest(temperature_max, temperature_moy, temperature_min) <= 60
        AND least(humidite_moyenne, precipitations_jour, wind_speed_max, radiation_solaire) >= 0
        AND least(idhc_30j, jours_sans_pluie, score_risque) >= 0
        AND greatest(humidite_moyenne, score_risque) <= 100
        AND temperature_min <= temperature_max
        AND temperature_min <= temperature_moy AND temperature_moy <= temperature_max,
        true
    )
)
SELECT l.recu_le, count(s.id_ligne) AS nb_charges, count(*) - count(s.id_ligne) AS nb_rejets,
    sum(s.precipitations_jour)::DECIMAL(18, 2) AS pluie_totale
FROM faits_livres l LEFT JOIN sound s ON s.id_ligne = l.id_ligne
GROUP BY l.recu_le
