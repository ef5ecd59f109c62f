-- uses: curated_matches
SELECT Div, rank, Match_ID, Season, match_date, HomeTeam, AwayTeam, FTHG, FTAG, margin FROM (
    SELECT *, abs(FTHG - FTAG)::INTEGER AS margin,
           row_number() OVER (PARTITION BY Div
                              ORDER BY abs(FTHG - FTAG) DESC, FTHG + FTAG DESC, match_date, Match_ID)::INTEGER AS rank
    FROM curated_matches
) WHERE rank <= 10
