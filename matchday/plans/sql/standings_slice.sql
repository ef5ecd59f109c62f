-- uses: league_standings
SELECT Season, Team, WinPercentage, GoalsScored, GoalDifferentials
FROM league_standings
WHERE Season IN (2004, 2008, 2012)
  AND Team IN (SELECT Team FROM league_standings WHERE TeamPosition = 1)
