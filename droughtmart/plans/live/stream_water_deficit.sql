WITH counted AS (
    SELECT station_code, date_notif, max(et0_mm) - max(precip_mm) AS balance
    FROM notifications JOIN et0_journalier ON id_station = station_code AND date_et0 = date_notif
    WHERE precip_mm >= 0 AND et0_mm >= 0
    GROUP BY ALL
)
SELECT station_code, max(date_notif) AS derniere_date, count(*) AS nb_jours,
    greatest(sum(balance), 0)::DECIMAL(8, 2) AS idhc_30j,
    if(idhc_30j < 50, 'Normal', if(idhc_30j <= 100, 'Modéré', 'Critique')) AS categorie_idhc
FROM (SELECT * FROM counted QUALIFY date_notif > max(date_notif) OVER (PARTITION BY station_code) - 30)
GROUP BY station_code
