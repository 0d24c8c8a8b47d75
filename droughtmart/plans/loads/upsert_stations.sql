WITH coded AS (
    SELECT *,
        regexp_extract(upper(trim(code_station, ' ')), '^STN[ _-]+(\p{L}{3})[ _-]+([0-9]+)$', ['letters', 'digits'])
            AS parts,
        ltrim(parts['digits'], '0') AS number,
        if(parts['letters'] <> '', 'STN_' || parts['letters'] || '_' || repeat('0', 3 - length(number)) || number, NULL)
            AS code
    FROM stations_livrees
), changes AS (
    SELECT code AS code_station, nom_station, ville, zone_geo, altitude, capteur_type, latitude, longitude
    FROM coded
    WHERE length(code) <= 20 AND length(nom_station) <= 100 AND length(ville) <= 50 AND length(zone_geo) <= 50
        AND capteur_type IN ('Digital', 'Analogique')
        AND (altitude BETWEEN -100 AND 5000 AND latitude BETWEEN 21 AND 36 AND longitude BETWEEN -17 AND -1)
            IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY recu_le DESC, id_ligne DESC) = 1
)
SELECT *, 'kept' AS action FROM dim_station ANTI JOIN changes USING (code_station)
UNION ALL BY NAME
SELECT c.*, s.id_station, s.date_installation, s.actif, 'updated' AS action
FROM changes c JOIN dim_station s USING (code_station)
UNION ALL BY NAME
SELECT *, true AS actif, 'inserted' AS action,
    (SELECT coalesce(max(id_station), 0) FROM dim_station) + row_number() OVER (ORDER BY code_station) AS id_station
FROM changes ANTI JOIN dim_station USING (code_station)
