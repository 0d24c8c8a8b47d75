WITH RECURSIVE days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), et0 AS (
    SELECT id_station, date_et0 AS date_complete, max(et0_mm) AS e FROM et0_journalier WHERE et0_mm >= 0 GROUP BY ALL
), steps AS MATERIALIZED (
    SELECT id_station, date_complete, if(precipitations_jour >= 0, e - precipitations_jour, NULL) AS step,
        row_number() OVER (PARTITION BY id_station ORDER BY date_complete) AS n
    FROM days LEFT JOIN et0 USING (id_station, date_complete)
), levels (id_station, n, deficit) AS (
    SELECT DISTINCT id_station, 0::BIGINT, 0::DECIMAL(8, 2) FROM steps
    UNION ALL
    SELECT s.id_station, s.n, least(greatest(deficit + coalesce(step, 0), 0), 500)::DECIMAL(8, 2)
    FROM levels l JOIN steps s ON s.id_station = l.id_station AND s.n = l.n + 1
)
SELECT id_station, date_complete, deficit, step IS NOT NULL AS jour_compte FROM steps JOIN levels USING (id_station, n)
