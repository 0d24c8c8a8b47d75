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
)
SELECT id_ligne, column_name, rule, bad_value FROM fields WHERE rule IS NOT NULL
