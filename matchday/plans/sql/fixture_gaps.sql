-- uses: curated_matches, team_match_rows
WITH ranked AS (
    SELECT Div, Season, Team, row_number() OVER (PARTITION BY Div, Season ORDER BY count(*) DESC, Team) AS place
    FROM team_match_rows GROUP BY Div, Season, Team
), members AS (
    SELECT r.* FROM ranked r JOIN divisions d ON d.Div = r.Div AND r.place <= d.teams_per_season
)
SELECT h.Div, h.Season, h.Team AS HomeTeam, a.Team AS AwayTeam, CASE count(c.Match_ID) WHEN 0 THEN 'missing' ELSE 'repeated' END AS status,
       count(c.Match_ID) AS matches, min(c.match_date) AS first_date, max(c.match_date) AS last_date
FROM members h
JOIN members a ON a.Div = h.Div AND a.Season = h.Season AND a.Team <> h.Team
LEFT JOIN curated_matches c ON c.Div = h.Div AND c.Season = h.Season AND c.HomeTeam = h.Team AND c.AwayTeam = a.Team
GROUP BY ALL HAVING count(c.Match_ID) <> 1
