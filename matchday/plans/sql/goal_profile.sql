SELECT 'FTHG' AS column_name, count(FTHG)::BIGINT AS count, avg(FTHG)::DOUBLE AS mean,
       stddev_samp(FTHG)::DOUBLE AS stddev, min(FTHG)::INTEGER AS min, max(FTHG)::INTEGER AS max
FROM match_results
UNION ALL
SELECT 'FTAG', count(FTAG)::BIGINT, avg(FTAG)::DOUBLE, stddev_samp(FTAG)::DOUBLE,
       min(FTAG)::INTEGER, max(FTAG)::INTEGER
FROM match_results
