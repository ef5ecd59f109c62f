-- uses: team_match_rows, division_champions
WITH m AS (
    SELECT Div, Season, count(*)::BIGINT AS matches, sum(FTHG + FTAG)::BIGINT AS goals,
           count(*) FILTER (WHERE FTR = 'D')::BIGINT AS draws
    FROM curated_matches GROUP BY Div, Season
), t AS (
    SELECT Div, Season, count(DISTINCT Team)::BIGINT AS teams FROM team_match_rows GROUP BY Div, Season
)
SELECT m.Div, m.Season, t.teams, m.matches, m.goals, m.draws, c.Team AS champion
FROM m JOIN t USING (Div, Season)
LEFT JOIN division_champions c ON c.Div = m.Div AND c.Season = m.Season
