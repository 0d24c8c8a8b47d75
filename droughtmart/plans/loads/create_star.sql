SELECT table_name, column_name, ordinal_position::INTEGER AS column_position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type) END AS data_type,
    CASE table_name WHEN 'dim_region' THEN (SELECT count(*) FROM dim_region)
        WHEN 'dim_alerte' THEN (SELECT count(*) FROM dim_alerte) ELSE 0 END AS nb_lignes
FROM information_schema.columns
WHERE table_name IN ('dim_temps', 'dim_station', 'dim_alerte', 'dim_region', 'fait_releves_climatiques')
