-- uses: league_standings
SELECT Season, Team, WinPercentage, GoalsScored, GoalDifferentials
FROM league_standings WHERE TeamPosition = 1
ORDER BY Season
