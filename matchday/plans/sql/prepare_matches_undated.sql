SELECT Match_ID, Div, Season, HomeTeam, AwayTeam, HTHG, HTAG, HTR, source_file, loaded_at,
       FTHG AS HomeTeamGoals, FTAG AS AwayTeamGoals, FTR AS FinalResult
FROM match_results
