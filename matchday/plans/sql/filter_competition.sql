SELECT Match_ID, Div, Season, Date, HomeTeam, AwayTeam,
       FTHG AS HomeTeamGoals, FTAG AS AwayTeamGoals, FTR AS FinalResult
FROM match_results
WHERE Div = 'D1' AND Season BETWEEN 2000 AND 2015
