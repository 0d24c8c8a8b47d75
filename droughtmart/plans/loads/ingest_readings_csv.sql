WITH files AS (
    SELECT nom_fichier, regexp_split_to_array(contenu, '\r?\n') AS lines
    FROM fichiers_sources WHERE nom_fichier LIKE '%.csv'
), split AS (
    SELECT nom_fichier, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
    FROM (
        SELECT nom_fichier, unnest(lines[2:]) AS line
        FROM files
        WHERE regexp_full_match(lines[1], '\x{FEFF}?timestamp,st_id,temp_c,hum_pct,wind_speed')
    )
), typed AS (
    SELECT nom_fichier, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS horodatage, try_cast(f[2] AS BIGINT) AS st_id,
        list_transform(f[3:], lambda x: try_cast(nullif(nullif(trim(x, ' '), ''), 'NaN') AS DECIMAL(38, 2))) AS m
    FROM split
    WHERE len(f) = 5
        AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND f[1] NOT LIKE '0000%'
        AND regexp_full_match(f[2], '[+-]?\d+')
        AND list_bool_and(list_transform(f[3:], lambda x: regexp_full_match(x, ' *(|NaN|[+-]?0*\d{1,9}(\.\d+)?) *')))
)
SELECT nom_fichier, horodatage, st_id,
    m[1]::DECIMAL(5, 2) AS temp_c, m[2]::DECIMAL(5, 2) AS hum_pct, m[3]::DECIMAL(6, 2) AS wind_speed
FROM typed
WHERE horodatage IS NOT NULL AND st_id IS NOT NULL
    AND coalesce(abs(m[1]) < 1000 AND abs(m[2]) < 1000 AND abs(m[3]) < 10000, true)
