WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
)
SELECT date_complete AS date_notif, id_station AS station_code, round(p, 1)::DECIMAL(6, 1) AS precip_mm,
    if(p = 0, 'Aucune', 'Pluie') AS type_precip,
    if(p <= 15, 'RAS', if(p <= 30, 'Jaune', if(p <= 50, 'Orange', 'Rouge'))) AS severity_index,
    'Alerte ' || severity_index || ': ' || precip_mm || 'mm de pluie' AS alert_msg
FROM (SELECT *, precipitations_jour AS p FROM days)
WHERE p >= 0
