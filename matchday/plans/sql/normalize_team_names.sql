WITH occ AS (
    SELECT raw_name, count(*) AS n
    FROM (SELECT HomeTeam AS raw_name FROM match_results
          UNION ALL SELECT AwayTeam FROM match_results)
    WHERE raw_name IS NOT NULL
    GROUP BY raw_name
), k AS (
    SELECT raw_name, n, spelling, lower(spelling) AS key
    FROM (SELECT raw_name, n, trim(nfc_normalize(raw_name), ' ' || chr(9)) AS spelling FROM occ)
), top AS (
    SELECT key, spelling FROM (
        SELECT key, spelling,
               row_number() OVER (PARTITION BY key ORDER BY sum(n) DESC, spelling ASC) AS rn
        FROM k GROUP BY key, spelling
    ) WHERE rn = 1
), al AS (
    SELECT lower(nfc_normalize(alias)) AS key, min(team) AS team FROM team_aliases GROUP BY 1
)
SELECT k.raw_name, coalesce(al.team, top.spelling) AS team
FROM k LEFT JOIN al ON k.key = al.key LEFT JOIN top ON k.key = top.key
