WITH coded AS (
    SELECT *,
        regexp_extract(upper(trim(code_station, ' ')), '^STN[ _-]+(\p{L}{3})[ _-]+([0-9]+)$', ['letters', 'digits'])
            AS parts,
        ltrim(parts['digits'], '0') AS number,
        if(parts['letters'] <> '', 'STN_' || parts['letters'] || '_' || repeat('0', 3 - length(number)) || number, NULL)
            AS code
    FROM stations_livrees
), sound AS (
    SELECT code, recu_le, id_ligne, nom_station, ville, zone_geo
    FROM coded
    WHERE length(code) <= 20 AND length(nom_station) <= 100 AND length(ville) <= 50 AND length(zone_geo) <= 50
        AND capteur_type IN ('Digital', 'Analogique') AND recu_le IS NOT NULL
        AND (altitude BETWEEN -100 AND 5000 AND latitude BETWEEN 21 AND 36 AND longitude BETWEEN -17 AND -1)
            IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY code, recu_le ORDER BY id_ligne DESC) = 1
), ids AS (
    SELECT code_station AS code, id_station FROM dim_station
    UNION ALL
    SELECT code,
        (SELECT coalesce(max(id_station), 0) FROM dim_station) + row_number() OVER (ORDER BY min(recu_le), code)
    FROM sound ANTI JOIN dim_station ON code = code_station
    GROUP BY code
), versions AS (
    SELECT *, lead(since) OVER (PARTITION BY id_station ORDER BY since NULLS FIRST) AS until
    FROM (
        SELECT id_station, recu_le AS since, nom_station, ville, zone_geo FROM sound JOIN ids USING (code)
        UNION ALL
        SELECT id_station, NULL, nom_station, ville, zone_geo FROM dim_station
    )
), shown AS (
    SELECT id_station, annee, mois, count(*) AS nb
    FROM fait_releves_climatiques JOIN dim_temps USING (id_temps) JOIN dim_region USING (id_region)
    GROUP BY ALL
)
SELECT recu_le, annee, mois, nom_station, ville, zone_geo,
    sum(if(since IS DISTINCT FROM recu_le, nb, 0))::BIGINT AS nb_avant,
    sum(if(until IS DISTINCT FROM recu_le, nb, 0))::BIGINT AS nb_apres
FROM (SELECT DISTINCT recu_le FROM sound)
JOIN versions ON recu_le BETWEEN coalesce(since, '-infinity') AND coalesce(until, 'infinity')
JOIN shown USING (id_station)
GROUP BY recu_le, annee, mois, nom_station, ville, zone_geo
HAVING nb_avant <> nb_apres
