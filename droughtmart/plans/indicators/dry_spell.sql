WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), runs AS (
    SELECT id_station, date_complete, coalesce(precipitations_jour = 0, false) AS dry,
        count(*) FILTER (precipitations_jour > 0) OVER history AS rains,
        date_complete - (count(*) FILTER (precipitations_jour = 0) OVER history)::INTEGER AS island
    FROM days
    WINDOW history AS (PARTITION BY id_station ORDER BY date_complete)
)
SELECT id_station, date_complete,
    (count(*) FILTER (dry) OVER (PARTITION BY id_station, rains ORDER BY date_complete))::INTEGER AS jours_sans_pluie,
    (count(*) FILTER (dry) OVER (PARTITION BY id_station, island ORDER BY date_complete))::INTEGER AS jours_stricts,
    if(jours_sans_pluie > 20, 'Sécheresse sévère', if(jours_sans_pluie > 10, 'Sécheresse modérée', 'Normal'))
        AS statut_secheresse
FROM runs
