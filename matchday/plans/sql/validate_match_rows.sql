-- uses: match_dates
WITH r AS (
    SELECT DISTINCT ON (Match_ID, loaded_at) * FROM match_results
), j AS (
    SELECT r.*, d.Div IS NOT NULL AS known, d.first_season, d.last_season, md.match_date
    FROM r
    LEFT JOIN divisions d ON r.Div = d.Div
    LEFT JOIN match_dates md ON r.Date = md.raw_date
), c AS (
    SELECT Match_ID, loaded_at,
           (FTHG IS NULL OR FTAG IS NULL OR FTHG < 0 OR FTAG < 0) AS score_bad,
           coalesce(FTR IN ('H', 'A', 'D'), false) AS result_ok,
           *
    FROM j
)
SELECT Match_ID, loaded_at, reasons FROM (
    SELECT Match_ID, loaded_at, list_sort(list_filter([
        CASE WHEN result_ok AND NOT score_bad AND FTR <> (CASE WHEN FTHG > FTAG THEN 'H' WHEN FTHG < FTAG THEN 'A' ELSE 'D' END)
             THEN 'conflict' END,
        CASE WHEN match_date IS NULL THEN 'date' END,
        CASE WHEN NOT known THEN 'div' END,
        CASE WHEN NOT result_ok THEN 'result' END,
        CASE WHEN coalesce(trim(HomeTeam, ' ' || chr(9)) = trim(AwayTeam, ' ' || chr(9)), false) THEN 'same_team' END,
        CASE WHEN score_bad THEN 'score' END,
        CASE WHEN Season IS NULL OR (known AND (Season < first_season OR (last_season IS NOT NULL AND Season > last_season)))
             THEN 'season' END,
        CASE WHEN HomeTeam IS NULL OR AwayTeam IS NULL
                  OR trim(HomeTeam, ' ' || chr(9)) = '' OR trim(AwayTeam, ' ' || chr(9)) = ''
             THEN 'team' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM c
) WHERE len(reasons) > 0
