-- uses: flags_from_result
SELECT DISTINCT FinalResult, HomeTeamWin, AwayTeamWin, GameTie FROM flags_from_result
