-- Leaves out the rules that forbid nulls: the job's own tests cover those.
WITH checks AS (
    SELECT 'dim_temps' AS table_name, id_temps AS id, unnest([
        ('range', 'annee', annee::VARCHAR, annee NOT BETWEEN 2000 AND 2100),
        ('range', 'mois', mois::VARCHAR, mois NOT BETWEEN 1 AND 12),
        ('range', 'jour', jour::VARCHAR, jour NOT BETWEEN 1 AND 31),
        ('range', 'trimestre', trimestre::VARCHAR, trimestre NOT BETWEEN 1 AND 4),
        ('range', 'semaine_annee', semaine_annee::VARCHAR, semaine_annee NOT BETWEEN 1 AND 53),
        ('length', 'jour_semaine', jour_semaine, length(jour_semaine) > 10),
        ('label', 'saison', saison, saison NOT IN ('Hiver', 'Printemps', 'Eté', 'Automne'))
    ]) AS c
    FROM dim_temps
    UNION ALL
    SELECT 'dim_station', id_station, unnest([
        ('length', 'code_station', code_station, length(code_station) > 20),
        ('length', 'nom_station', nom_station, length(nom_station) > 100),
        ('length', 'ville', ville, length(ville) > 50),
        ('length', 'zone_geo', zone_geo, length(zone_geo) > 50),
        ('range', 'altitude', altitude::VARCHAR, altitude NOT BETWEEN -100 AND 5000),
        ('range', 'latitude', latitude::VARCHAR, latitude NOT BETWEEN 21 AND 36),
        ('range', 'longitude', longitude::VARCHAR, longitude NOT BETWEEN -17 AND -1),
        ('label', 'capteur_type', capteur_type, capteur_type NOT IN ('Digital', 'Analogique')),
        ('reference', 'zone_geo', zone_geo, zone_geo NOT IN (SELECT zone_geo FROM dim_region))
    ])
    FROM dim_station
    UNION ALL
    SELECT 'dim_region', id_region, unnest([
        ('length', 'zone_geo', zone_geo, length(zone_geo) > 50),
        ('length', 'region_admin', region_admin, length(region_admin) > 100),
        ('length', 'principal_culture', principal_culture, length(principal_culture) > 50),
        ('range', 'superficie_ha', superficie_ha::VARCHAR, superficie_ha <= 0),
        ('label', 'risque_secheresse', risque_secheresse, risque_secheresse NOT IN ('Faible', 'Moyen', 'Élevé'))
    ])
    FROM dim_region
    UNION ALL
    SELECT 'dim_alerte', id_alerte, unnest([
        ('range', 'niveau_urgence', niveau_urgence::VARCHAR, niveau_urgence NOT BETWEEN 0 AND 3),
        ('label', 'type_precip', type_precip, type_precip NOT IN ('Pluie', 'Grêle', 'Neige', 'Aucune')),
        ('label', 'severity_index', severity_index, severity_index NOT IN ('RAS', 'Jaune', 'Orange', 'Rouge')),
        ('label', 'code_couleur', code_couleur, code_couleur NOT IN ('GREEN', 'YELLOW', 'ORANGE', 'RED'))
    ])
    FROM dim_alerte
    UNION ALL
    SELECT 'dim_temps', max(id_temps), ('unique', 'date_complete', date_complete::VARCHAR, count(*) > 1)
    FROM dim_temps GROUP BY date_complete
    UNION ALL
    SELECT 'dim_station', max(id_station), ('unique', 'code_station', code_station, count(*) > 1)
    FROM dim_station GROUP BY code_station
    UNION ALL
    SELECT 'dim_region', max(id_region), ('unique', 'zone_geo', zone_geo, count(*) > 1)
    FROM dim_region GROUP BY zone_geo
)
SELECT table_name, id::VARCHAR AS row_key, c[1] AS rule, c[2] AS column_name, c[3] AS bad_value FROM checks WHERE c[4]
