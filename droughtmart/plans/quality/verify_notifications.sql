SELECT station_code, date_notif, precip_mm, type_precip, severity_index,
    if(precip_mm = 0, 'Aucune', 'Pluie') AS type_attendu,
    if(precip_mm <= 15, 'RAS', if(precip_mm <= 30, 'Jaune', if(precip_mm <= 50, 'Orange', 'Rouge')))
        AS severite_attendue
FROM notifications
WHERE precip_mm >= 0 AND coalesce(type_precip NOT IN ('Grêle', 'Neige'), true)
    AND (type_precip IS DISTINCT FROM type_attendu OR severity_index IS DISTINCT FROM severite_attendue)
