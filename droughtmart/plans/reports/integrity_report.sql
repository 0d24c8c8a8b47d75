SELECT count(*) AS total,
    sum((id_temps NOT IN (SELECT id_temps FROM dim_temps))::INTEGER)::BIGINT AS erreurs_temps,
    sum((id_station NOT IN (SELECT id_station FROM dim_station))::INTEGER)::BIGINT AS erreurs_station,
    sum((id_region NOT IN (SELECT id_region FROM dim_region))::INTEGER)::BIGINT AS erreurs_region,
    count(*) FILTER (
        id_temps IN (SELECT id_temps FROM dim_temps)
        AND id_station IN (SELECT id_station FROM dim_station)
        AND id_region IN (SELECT id_region FROM dim_region)
    ) = count(*) AS integre
FROM fait_releves_climatiques
