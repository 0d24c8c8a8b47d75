WITH sizes (table_name, at_start, offered) AS (
    SELECT 'dim_temps', 0, count(*) FROM dim_temps
    UNION ALL SELECT 'dim_region', 0, count(*) FROM dim_region
    UNION ALL SELECT 'dim_station', count(*), (SELECT count(*) FROM stations_livrees) FROM dim_station
), runs AS (
    SELECT table_name, offered, if(at_start = 0, offered, at_start) AS nb_lignes, unnest([1, 2]) AS run_number,
        unnest([at_start = 0, at_start + offered = 0]) AS was_empty
    FROM sizes
)
SELECT run_number, table_name, if(was_empty, 'loaded', 'reused') AS action, if(was_empty, offered, 0) AS nb_ajouts,
    nb_lignes
FROM runs
