-- uses: flags_from_result
SELECT * FROM flags_from_result WHERE HomeTeamWin + AwayTeamWin + GameTie <> 1
