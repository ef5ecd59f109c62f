SELECT count(*)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE Div = 'D1' AND Season BETWEEN 2000 AND 2015)::BIGINT AS rows_in_scope
FROM match_results
