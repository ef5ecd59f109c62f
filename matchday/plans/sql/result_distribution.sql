SELECT FTR AS FinalResult, count(*)::BIGINT AS count FROM match_results GROUP BY FTR
