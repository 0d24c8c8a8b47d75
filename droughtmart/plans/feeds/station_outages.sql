WITH gaps AS (
    SELECT st_id, horodatage AS debut, lead(horodatage) OVER (PARTITION BY st_id ORDER BY horodatage) AS fin,
        max(horodatage) OVER () AS newest
    FROM (SELECT DISTINCT st_id, horodatage FROM releves_meteo WHERE st_id IS NOT NULL AND horodatage IS NOT NULL)
)
SELECT st_id, debut, fin, (epoch_us(coalesce(fin, newest)) - epoch_us(debut)) / 3600000000 AS duree_heures,
    fin IS NULL AS en_cours
FROM gaps
WHERE duree_heures > 48
