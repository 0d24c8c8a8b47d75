WITH notified AS (
    SELECT station_code, date_notif,
        max(date_notif) FILTER (precip_mm > 0) OVER (PARTITION BY station_code) AS derniere_pluie
    FROM notifications WHERE station_code IS NOT NULL AND date_notif IS NOT NULL AND precip_mm >= 0
)
SELECT station_code, max(date_notif) AS derniere_date, derniere_pluie,
    (count(DISTINCT date_notif) FILTER (coalesce(date_notif > derniere_pluie, true)))::INTEGER AS jours_sans_pluie,
    if(jours_sans_pluie > 20, 'Sécheresse sévère', if(jours_sans_pluie > 10, 'Sécheresse modérée', 'Normal'))
        AS statut_secheresse
FROM notified
GROUP BY station_code, derniere_pluie
