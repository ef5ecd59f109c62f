-- uses: curated_matches
-- One row per match and side, with the team's own result W, D or L.
SELECT Match_ID, Div, Season, match_date, 'home' AS side, HomeTeam AS Team, AwayTeam AS Opponent,
       FTHG AS scored, FTAG AS against,
       CASE FTR WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' END AS result
FROM curated_matches
UNION ALL
SELECT Match_ID, Div, Season, match_date, 'away', AwayTeam, HomeTeam, FTAG, FTHG,
       CASE FTR WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' END
FROM curated_matches
