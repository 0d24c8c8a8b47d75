SELECT id_station, nullif(nom_station, '') AS nom_station, nullif(ville, '') AS ville, altitude,
    nullif(zone_geo, '') AS zone_geo, nullif(capteur_type, '') AS capteur_type
FROM dim_station
