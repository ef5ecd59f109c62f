-- uses: match_dates, latest_match_version, validate_match_rows, normalize_team_names
WITH r AS (
    SELECT l.*, md.match_date, upper(trim(l.Div, ' ' || chr(9))) AS new_div,
           upper(trim(l.FTR, ' ' || chr(9))) AS code,
           coalesce(l.FTHG >= 0 AND l.FTAG >= 0, false) AS scored
    FROM latest_match_version l
    JOIN validate_match_rows v ON v.Match_ID = l.Match_ID AND v.loaded_at = l.loaded_at
    LEFT JOIN match_dates md ON md.raw_date = l.Date
), s AS (
    SELECT r.*, d.first_season, coalesce(d.last_season, 9999) AS last_season,
           CASE WHEN r.FTHG > r.FTAG THEN 'H' WHEN r.FTHG < r.FTAG THEN 'A' ELSE 'D' END AS fits,
           CASE WHEN r.Season BETWEEN d.first_season AND coalesce(d.last_season, 9999) THEN r.Season
                ELSE year(r.match_date) - (month(r.match_date) < 8)::INTEGER END AS new_season
    FROM r JOIN divisions d ON d.Div = r.new_div
), f AS (
    SELECT *, CASE WHEN coalesce(code, '') = '' THEN fits ELSE code END AS new_ftr FROM s
    WHERE scored AND match_date IS NOT NULL AND new_season BETWEEN first_season AND last_season
      AND trim(HomeTeam, ' ' || chr(9)) <> '' AND trim(AwayTeam, ' ' || chr(9)) <> ''
      AND trim(HomeTeam, ' ' || chr(9)) <> trim(AwayTeam, ' ' || chr(9))
)
SELECT f.Match_ID, f.new_div AS Div, f.new_season::INTEGER AS Season, f.match_date,
       h.team AS HomeTeam, a.team AS AwayTeam, f.FTHG, f.FTAG, f.new_ftr AS FTR, f.loaded_at,
       list_filter([
           CASE WHEN f.new_div IS DISTINCT FROM f.Div THEN 'Div' END,
           CASE WHEN f.new_ftr IS DISTINCT FROM f.FTR THEN 'FTR' END,
           CASE WHEN f.new_season IS DISTINCT FROM f.Season THEN 'Season' END
       ], lambda x: x IS NOT NULL) AS repairs
FROM f
JOIN normalize_team_names h ON h.raw_name = f.HomeTeam
JOIN normalize_team_names a ON a.raw_name = f.AwayTeam
WHERE f.new_ftr = f.fits AND h.team <> a.team
