-- uses: match_dates, latest_match_version, validate_match_rows, normalize_team_names
SELECT l.Match_ID, l.Div, l.Season, md.match_date, h.team AS HomeTeam, a.team AS AwayTeam,
       l.FTHG, l.FTAG, l.FTR, l.loaded_at
FROM latest_match_version l
LEFT JOIN validate_match_rows v ON v.Match_ID = l.Match_ID AND v.loaded_at = l.loaded_at
JOIN normalize_team_names h ON h.raw_name = l.HomeTeam
JOIN normalize_team_names a ON a.raw_name = l.AwayTeam
LEFT JOIN match_dates md ON md.raw_date = l.Date
WHERE v.Match_ID IS NULL AND h.team <> a.team
