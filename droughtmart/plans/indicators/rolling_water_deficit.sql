WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), et0 AS (
    SELECT id_station, date_et0 AS date_complete, max(et0_mm) AS e FROM et0_journalier WHERE et0_mm >= 0 GROUP BY ALL
), sums AS (
    SELECT id_station, date_complete,
        sum(e - precipitations_jour) FILTER (precipitations_jour >= 0) OVER past AS total,
        count(e) FILTER (precipitations_jour >= 0) OVER past AS nb_jours
    FROM days LEFT JOIN et0 USING (id_station, date_complete)
    WINDOW past AS (PARTITION BY id_station ORDER BY date_complete RANGE INTERVAL 29 DAYS PRECEDING)
)
SELECT id_station, date_complete, if(total < 0, 0, total)::DECIMAL(8, 2) AS idhc_30j, nb_jours,
    if(total < 50, 'Normal', if(total <= 100, 'Modéré', 'Critique')) AS categorie_idhc,
    coalesce(total > 500, false) AS hors_limite
FROM sums
