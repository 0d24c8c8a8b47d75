WITH heat AS (
    SELECT id_station, horodatage::DATE AS date_complete, max(temp_c) FILTER (temp_c BETWEEN -50 AND 60) AS t
    FROM releves_meteo JOIN dim_station ON id_station = st_id
    WHERE horodatage IS NOT NULL
    GROUP BY ALL
), notices AS (
    SELECT station_code AS id_station, date_notif AS date_complete, max(precip_mm) FILTER (precip_mm >= 0) AS p,
        max(list_position(['Jaune', 'Orange', 'Rouge'], severity_index)) AS u
    FROM notifications GROUP BY ALL
), balances AS (
    SELECT n.id_station, date_complete, max(et0_mm) - p AS balance
    FROM notices n JOIN et0_journalier e ON e.id_station = n.id_station AND date_et0 = date_complete AND et0_mm >= 0
    GROUP BY n.id_station, date_complete, p
), deficits AS (
    SELECT h.*, if(sum(balance) < 0, 0, sum(balance))::DECIMAL(8, 2) AS i
    FROM heat h
    LEFT JOIN balances b
        ON b.id_station = h.id_station AND b.date_complete BETWEEN h.date_complete - 29 AND h.date_complete
    GROUP BY h.id_station, h.date_complete, h.t
), scored AS (
    SELECT *,
        4 * if(i > 150, 150, i) + 22.5 * if(t < 20, 0, if(t > 40, 20, t - 20)) + 150 * coalesce(u, 0) AS fifteenths
    FROM deficits LEFT JOIN notices USING (id_station, date_complete)
)
SELECT id_station, date_complete, t AS temperature_max, p AS precipitations_jour,
    coalesce(u, 0)::SMALLINT AS niveau_urgence, i AS idhc_30j,
    ((((fifteenths * 1000)::BIGINT + 750) // 1500) * 0.1)::DECIMAL(5, 2) AS score_risque,
    if(t > 40 OR i > 100 OR score_risque > 75, 'URGENT', 'SURVEILLANCE') AS priorite
FROM scored
