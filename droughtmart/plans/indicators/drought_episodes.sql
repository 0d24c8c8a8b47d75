WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
)
SELECT d.id_station, min(d.date_complete) AS debut, max(d.date_complete) AS fin, count(*) AS nb_jours_secs,
    if(count(*) > 20, 'Sécheresse sévère', 'Sécheresse modérée') AS statut_secheresse,
    w.date_complete AS date_pluie, w.precipitations_jour AS pluie_mm
FROM (SELECT * FROM days WHERE precipitations_jour = 0) d
ASOF LEFT JOIN (SELECT * FROM days WHERE precipitations_jour > 0) w
    ON w.id_station = d.id_station AND d.date_complete < w.date_complete
GROUP BY d.id_station, w.date_complete, w.precipitations_jour
HAVING count(*) > 10
