SELECT a.station_code, a.recu_le, count(st_id) OVER alert AS nb_releves,
    max(wind_speed) FILTER (wind_speed >= 0) OVER alert AS vent_max, horodatage, temp_c, hum_pct
FROM (
    SELECT DISTINCT station_code, recu_le FROM notifications
    WHERE station_code IS NOT NULL AND severity_index IN ('Orange', 'Rouge')
) a
LEFT JOIN releves_meteo r
    ON st_id = station_code AND horodatage > a.recu_le - INTERVAL 24 HOURS AND horodatage <= a.recu_le
WINDOW alert AS (PARTITION BY a.station_code, a.recu_le)
QUALIFY row_number() OVER (alert ORDER BY horodatage DESC, r.recu_le DESC, temp_c DESC, hum_pct DESC) = 1
