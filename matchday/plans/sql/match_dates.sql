-- Every distinct raw Date with its parsed value: yyyy-MM-dd, or dd/MM/yy with two-digit
-- years below 50 read as 20yy and the rest as 19yy; anything else (or an impossible
-- calendar date) parses to NULL.
SELECT raw_date,
       CASE
           WHEN iso IS NOT NULL THEN 'iso'
           WHEN dmy IS NOT NULL THEN 'dmy'
           ELSE 'none'
       END AS format,
       coalesce(iso, dmy) AS match_date
FROM (
    SELECT raw_date,
           CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(raw_date, '%Y-%m-%d')::DATE END AS iso,
           CASE WHEN regexp_full_match(raw_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                THEN try_strptime(
                    (CASE WHEN substr(raw_date, 7, 2)::INTEGER < 50 THEN 2000 ELSE 1900 END
                     + substr(raw_date, 7, 2)::INTEGER)::VARCHAR
                    || '-' || substr(raw_date, 4, 2) || '-' || substr(raw_date, 1, 2),
                    '%Y-%m-%d')::DATE END AS dmy
    FROM (SELECT DISTINCT Date AS raw_date FROM match_results WHERE Date IS NOT NULL)
)
