WITH facts AS (
    SELECT 'loaded' AS state, * FROM fait_releves_climatiques
    QUALIFY id_releve = max(id_releve) OVER (PARTITION BY id_temps, id_station)
    UNION ALL BY NAME
    SELECT 'merged' AS state, * FROM (${upsert_facts})
), located AS (
    SELECT * FROM facts JOIN dim_temps USING (id_temps) JOIN dim_station USING (id_station)
), shown AS (
    SELECT state, 'v_alertes_urgentes' AS vue, date_complete, score_risque,
        temperature_max > 40 OR idhc_30j > 100 OR score_risque > 75 AS flagged
    FROM located
    UNION ALL
    SELECT state, 'mv_dashboard_kpis', date_complete, score_risque, coalesce(score_risque >= 75, true)
    FROM located JOIN dim_region USING (id_region)
), stages (etape, vue, state) AS (
    VALUES (1, 'v_alertes_urgentes', 'empty'), (1, 'mv_dashboard_kpis', 'empty'),
        (2, 'v_alertes_urgentes', 'loaded'), (2, 'mv_dashboard_kpis', 'empty'),
        (3, 'v_alertes_urgentes', 'loaded'), (3, 'mv_dashboard_kpis', 'loaded'),
        (4, 'v_alertes_urgentes', 'merged'), (4, 'mv_dashboard_kpis', 'loaded'),
        (5, 'v_alertes_urgentes', 'merged'), (5, 'mv_dashboard_kpis', 'merged')
)
SELECT etape, vue, count(date_complete) AS nb_lignes, count(*) FILTER (flagged) AS nb_signales,
    sum(score_risque)::DECIMAL(18, 2) AS score_total, max(date_complete) AS derniere_date
FROM stages LEFT JOIN shown USING (vue, state)
GROUP BY etape, vue
