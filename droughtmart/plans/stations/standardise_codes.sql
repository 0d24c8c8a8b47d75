WITH coded AS (
    SELECT *,
        regexp_extract(upper(trim(code_station, ' ')), '^STN[ _-]+(\p{L}{3})[ _-]+([0-9]+)$', ['letters', 'digits'])
            AS parts,
        ltrim(parts['digits'], '0') AS number,
        if(parts['letters'] <> '', 'STN_' || parts['letters'] || '_' || repeat('0', 3 - length(number)) || number, NULL)
            AS code
    FROM stations_livrees
)
SELECT id_ligne, coalesce(code, c.code_station) AS code_station, code IS NOT NULL AS reconnu,
    (SELECT min(id_station) FROM dim_station s WHERE s.code_station = coalesce(code, c.code_station)) AS id_station
FROM coded c
