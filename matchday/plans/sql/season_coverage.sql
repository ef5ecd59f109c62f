SELECT DISTINCT Season, Div FROM match_results
WHERE Div = 'D1' AND Season BETWEEN 2000 AND 2015
ORDER BY Season
