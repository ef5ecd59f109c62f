-- uses: match_dates
SELECT DISTINCT Match_ID, loaded_at, match_date, days_late FROM (
    SELECT m.Match_ID, m.loaded_at, d.match_date,
           ((m.loaded_at AT TIME ZONE 'UTC')::DATE - d.match_date)::INTEGER AS days_late
    FROM match_results m JOIN match_dates d ON m.Date = d.raw_date
    WHERE m.loaded_at >= TIMESTAMPTZ '2018-06-01 00:00:00+00' AND d.match_date IS NOT NULL
) WHERE days_late > 30
