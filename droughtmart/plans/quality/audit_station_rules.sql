WITH checks AS (
    SELECT id_ligne, unnest([
        ('required', 'code_station', code_station, code_station IS NULL),
        ('required', 'nom_station', nom_station, nom_station IS NULL),
        ('required', 'ville', ville, ville IS NULL),
        ('required', 'zone_geo', zone_geo, zone_geo IS NULL),
        ('required', 'capteur_type', capteur_type, capteur_type IS NULL),
        ('length', 'code_station', code_station, length(code_station) > 20),
        ('length', 'nom_station', nom_station, length(nom_station) > 100),
        ('length', 'ville', ville, length(ville) > 50),
        ('length', 'zone_geo', zone_geo, length(zone_geo) > 50),
        ('range', 'altitude', altitude::VARCHAR, altitude NOT BETWEEN -100 AND 5000),
        ('range', 'latitude', latitude::VARCHAR, latitude NOT BETWEEN 21 AND 36),
        ('range', 'longitude', longitude::VARCHAR, longitude NOT BETWEEN -17 AND -1),
        ('label', 'capteur_type', capteur_type, capteur_type NOT IN ('Digital', 'Analogique'))
    ]) AS c
    FROM stations_livrees
)
SELECT id_ligne, c[1] AS rule, c[2] AS column_name, c[3] AS bad_value FROM checks WHERE c[4]
