-- uses: league_standings
SELECT Season, TeamPosition, Team, WinPercentage, GoalDifferentials
FROM league_standings
ORDER BY Season, TeamPosition
LIMIT 25
