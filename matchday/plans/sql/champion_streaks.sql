-- uses: division_champions
SELECT Div, Team, min(Season)::INTEGER AS first_season, max(Season)::INTEGER AS last_season,
       count(*)::INTEGER AS titles
FROM (
    SELECT Div, Team, Season,
           Season - row_number() OVER (PARTITION BY Div, Team ORDER BY Season) AS island
    FROM division_champions
) GROUP BY Div, Team, island
