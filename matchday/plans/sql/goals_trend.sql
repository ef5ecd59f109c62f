-- uses: curated_matches
WITH g AS (
    SELECT Div, Season, count(*)::BIGINT AS matches, avg(FTHG + FTAG)::DOUBLE AS goals_per_match
    FROM curated_matches GROUP BY Div, Season
)
SELECT c.Div, c.Season, c.matches, c.goals_per_match, c.goals_per_match - p.goals_per_match AS change
FROM g c LEFT JOIN g p ON p.Div = c.Div AND p.Season = c.Season - 1
