-- uses: curated_matches
SELECT Div, FTHG, FTAG, matches, matches / sum(matches) OVER (PARTITION BY Div) AS share
FROM (SELECT Div, FTHG, FTAG, count(*)::BIGINT AS matches FROM curated_matches GROUP BY ALL)
