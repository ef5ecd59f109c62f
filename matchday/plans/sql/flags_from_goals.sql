SELECT Match_ID, Div, Season, Date, HomeTeam, AwayTeam,
       FTHG AS HomeTeamGoals, FTAG AS AwayTeamGoals, FTR AS FinalResult,
       (CASE WHEN FTHG > FTAG THEN 1 ELSE 0 END)::INTEGER AS HomeTeamWin,
       (CASE WHEN FTHG < FTAG THEN 1 ELSE 0 END)::INTEGER AS AwayTeamWin,
       (CASE WHEN FTHG = FTAG THEN 1 ELSE 0 END)::INTEGER AS GameTie
FROM match_results
