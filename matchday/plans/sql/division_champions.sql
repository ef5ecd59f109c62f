-- uses: all_division_standings
SELECT Div, Season, Team, Played, Win, GoalDifferentials, WinPercentage
FROM all_division_standings WHERE TeamPosition = 1
