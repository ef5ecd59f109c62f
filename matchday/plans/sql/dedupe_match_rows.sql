SELECT DISTINCT * FROM match_results
