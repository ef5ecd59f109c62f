-- uses: match_dates
SELECT d.raw_date, d.format, d.match_date, count(*)::BIGINT AS rows
FROM match_results m JOIN match_dates d ON m.Date = d.raw_date
GROUP BY ALL
