WITH days AS (
    SELECT f.*, t.date_complete, t.annee, t.mois
    FROM fait_releves_climatiques f JOIN dim_temps t USING (id_temps)
    QUALIFY row_number() OVER (PARTITION BY id_station, date_complete ORDER BY id_releve DESC) = 1
), et0 AS (
    SELECT id_station, date_et0 AS date_complete, max(et0_mm) AS e FROM et0_journalier WHERE et0_mm >= 0 GROUP BY ALL
), corrections AS (
    SELECT id_station, id_temps, try_cast(trim(precipitations_jour, ' ') AS DECIMAL(18, 2)) AS new_rain
    FROM faits_livres
    WHERE regexp_full_match(precipitations_jour, ' *[+-]?[0-9]+(\.[0-9]+)? *') AND new_rain >= 0 AND new_rain < 10000
    QUALIFY row_number() OVER (PARTITION BY id_station, id_temps ORDER BY recu_le DESC, id_ligne DESC) = 1
), sums AS (
    SELECT id_station, date_complete, if(precipitations_jour >= 0, precipitations_jour, NULL) AS old_rain,
        sum(e - old_rain) OVER past AS old_sum, sum(e - coalesce(new_rain, old_rain)) OVER past AS new_sum
    FROM days LEFT JOIN et0 USING (id_station, date_complete) LEFT JOIN corrections USING (id_station, id_temps)
    WINDOW past AS (PARTITION BY id_station ORDER BY date_complete RANGE INTERVAL 29 DAYS PRECEDING)
)
SELECT id_station, date_complete, if(old_sum < 0, 0, old_sum)::DECIMAL(8, 2) AS idhc_avant,
    if(new_sum < 0, 0, new_sum)::DECIMAL(8, 2) AS idhc_apres
FROM sums
WHERE idhc_avant IS DISTINCT FROM idhc_apres
