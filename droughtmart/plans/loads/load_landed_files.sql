-- All files in one go. The first steps take the names of the tables that the later ones read.
WITH releves_meteo AS (
    SELECT * FROM (${ingest_readings_csv}) WHERE year(horodatage) BETWEEN 2000 AND 2100
), notifications AS (
    SELECT n.*, recu_le FROM (${ingest_notifications_json}) n JOIN fichiers_sources USING (nom_fichier)
), fait_releves_climatiques AS (
    SELECT f.*, date_complete AS id_temps, id_alerte
    FROM (${load_warehouse}) f
    LEFT JOIN (${alert_lookup}) ON station_code = id_station AND date_notif = date_complete
), dim_temps AS (
    SELECT DISTINCT id_temps, year(id_temps)::SMALLINT AS annee, month(id_temps)::SMALLINT AS mois,
        ['Hiver', 'Printemps', 'Eté', 'Automne'][month(id_temps) % 12 // 3 + 1] AS saison
    FROM fait_releves_climatiques
)
SELECT * FROM (${refresh_dashboard})
