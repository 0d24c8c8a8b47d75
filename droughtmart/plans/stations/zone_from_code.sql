WITH matches AS (
    SELECT id_ligne, zone_geo AS declared,
        (SELECT min(id_region) FROM dim_region r WHERE contains(code_station, upper(r.zone_geo[:3]))) AS found
    FROM stations_livrees
)
SELECT id_ligne, id_region, zone_geo, found IS NULL AS par_defaut, coalesce(declared = zone_geo, false) AS conforme
FROM (SELECT *, coalesce(found, (SELECT max(id_region) FROM dim_region)) AS id_region FROM matches)
LEFT JOIN dim_region USING (id_region)
