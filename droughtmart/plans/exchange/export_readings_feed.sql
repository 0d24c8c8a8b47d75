SELECT date_complete || ' 12:00:00' AS horodatage, date_complete, id_station AS st_id, temperature_max AS temp_c,
    humidite_moyenne AS hum_pct, wind_speed_max AS wind_speed
FROM fait_releves_climatiques JOIN dim_temps USING (id_temps)
