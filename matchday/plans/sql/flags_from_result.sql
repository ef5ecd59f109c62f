SELECT Match_ID, Div, Season, Date, HomeTeam, AwayTeam,
       FTHG AS HomeTeamGoals, FTAG AS AwayTeamGoals, FTR AS FinalResult,
       (CASE WHEN FTR = 'H' THEN 1 ELSE 0 END)::INTEGER AS HomeTeamWin,
       (CASE WHEN FTR = 'A' THEN 1 ELSE 0 END)::INTEGER AS AwayTeamWin,
       (CASE WHEN FTR = 'D' THEN 1 ELSE 0 END)::INTEGER AS GameTie
FROM match_results
