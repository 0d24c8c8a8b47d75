-- Compares every pair of stations, which only a small table allows.
WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), missing AS (
    SELECT id_station, date_complete
    FROM dim_station JOIN dim_temps ON date_complete >= coalesce(date_installation, date_complete)
    WHERE coalesce(actif, true)
        AND date_complete BETWEEN (SELECT min(date_complete) FROM days) AND (SELECT max(date_complete) FROM days)
    EXCEPT SELECT id_station, date_complete FROM days
), neighbours AS (
    SELECT a.id_station, b.id_station AS id_voisin,
        2 * 6371 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        )) AS km
    FROM dim_station a JOIN dim_station b ON b.actif AND b.id_station <> a.id_station
    WHERE km IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.id_station ORDER BY round(km * 1000), id_voisin) <= 3
)
SELECT m.id_station, m.date_complete, count(id_releve) AS nb_voisins,
    weighted_avg(if(temperature_max BETWEEN -50 AND 60, temperature_max, NULL), 1 / greatest(km, 1) ** 2)
        AS temperature_max,
    weighted_avg(if(precipitations_jour >= 0, precipitations_jour, NULL), 1 / greatest(km, 1) ** 2)
        AS precipitations_jour
FROM missing m
LEFT JOIN neighbours n ON n.id_station = m.id_station
LEFT JOIN days d ON d.id_station = id_voisin AND d.date_complete = m.date_complete
GROUP BY m.id_station, m.date_complete
