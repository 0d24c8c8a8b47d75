SELECT st_id, horodatage, temp_c, wind_speed, severity_index, precip_mm
FROM releves_meteo JOIN notifications ON station_code = st_id AND date_notif = horodatage::DATE
WHERE severity_index IN ('Jaune', 'Orange', 'Rouge')
