SELECT station_code, date_notif, precip_mm, type_precip, severity_index,
    (
        SELECT min(id_alerte) FROM dim_alerte a
        WHERE a.type_precip = n.type_precip AND a.severity_index = n.severity_index
    ) AS id_alerte,
    count(*) OVER station_day AS nb_notifications
FROM notifications n
WHERE station_code IS NOT NULL AND date_notif IS NOT NULL
WINDOW station_day AS (PARTITION BY station_code, date_notif)
QUALIFY row_number() OVER (
    station_day ORDER BY list_position(['Rouge', 'Orange', 'Jaune', 'RAS'], severity_index),
        precip_mm DESC, recu_le DESC, type_precip, severity_index
) = 1
