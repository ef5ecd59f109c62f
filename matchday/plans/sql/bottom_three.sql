-- uses: all_division_standings
SELECT Div, Season, TeamPosition, Team, WinPercentage FROM (
    SELECT *, row_number() OVER (PARTITION BY Div, Season ORDER BY TeamPosition DESC) AS rn
    FROM all_division_standings
) WHERE rn <= 3
