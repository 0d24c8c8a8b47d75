WITH counts AS (
    SELECT zone_geo, year(date_notif)::SMALLINT AS annee, month(date_notif)::SMALLINT AS mois, severity_index,
        count(*) AS nb_alertes
    FROM (SELECT DISTINCT * EXCLUDE (recu_le) FROM notifications) JOIN dim_station ON id_station = station_code
    WHERE date_notif IS NOT NULL AND severity_index IN ('RAS', 'Jaune', 'Orange', 'Rouge')
    GROUP BY ALL
)
SELECT *, nb_alertes / sum(nb_alertes) OVER (PARTITION BY zone_geo, annee, mois) AS frequence
FROM counts
