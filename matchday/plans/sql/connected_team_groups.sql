-- uses: curated_matches
WITH RECURSIVE e AS (
    SELECT DISTINCT HomeTeam AS a, AwayTeam AS b FROM curated_matches
    UNION SELECT DISTINCT AwayTeam, HomeTeam FROM curated_matches
), reach(team, other) AS (
    SELECT DISTINCT a, a FROM e
    UNION
    SELECT r.team, e.b FROM reach r JOIN e ON e.a = r.other
)
SELECT team, "group", count(*) OVER (PARTITION BY "group")::BIGINT AS group_size
FROM (SELECT team, min(other) AS "group" FROM reach GROUP BY team)
