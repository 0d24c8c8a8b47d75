-- DuckDB's JSON parser also lets NaN and trailing commas through; the job rejects files that have them.
WITH records AS (
    SELECT nom_fichier, unnest(json_extract(if(json_valid(contenu), contenu, '[]'), '$[*]')) AS r
    FROM fichiers_sources WHERE nom_fichier LIKE '%.json'
), typed AS (
    SELECT nom_fichier, try_cast(r ->> 'date' AS DATE) AS date_notif,
        try_cast(r ->> 'station_code' AS BIGINT) AS station_code,
        try_cast(try_cast(r ->> 'precip_mm' AS DECIMAL(18, 2)) AS DECIMAL(6, 2)) AS precip_mm,
        r ->> 'type_precip' AS type_precip, r ->> 'severity_index' AS severity_index, r ->> 'alert_msg' AS alert_msg,
        coalesce(json_type(r, '$.precip_mm'), 'NULL') AS rain_type
    FROM records
    WHERE regexp_full_match(r ->> 'date', '\d{4}-\d\d-\d\d')
        AND json_type(r, '$.station_code') IN ('BIGINT', 'UBIGINT')
)
SELECT * EXCLUDE (rain_type)
FROM typed
WHERE year(date_notif) > 0 AND station_code IS NOT NULL
    AND (rain_type = 'NULL' OR (rain_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND precip_mm IS NOT NULL))
