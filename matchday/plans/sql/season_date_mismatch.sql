-- uses: match_dates
SELECT DISTINCT Match_ID, loaded_at, Season, match_date, expected_season FROM (
    SELECT m.Match_ID, m.loaded_at, m.Season, d.match_date,
           (CASE WHEN month(d.match_date) >= 8 THEN year(d.match_date)
                 ELSE year(d.match_date) - 1 END)::INTEGER AS expected_season
    FROM match_results m JOIN match_dates d ON m.Date = d.raw_date
    WHERE m.Season IS NOT NULL AND d.match_date IS NOT NULL
) WHERE expected_season <> Season
