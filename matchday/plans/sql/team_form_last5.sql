-- uses: team_match_rows
SELECT Match_ID, side, Team AS team,
       concat_ws('', lag(result, 5) OVER w, lag(result, 4) OVER w, lag(result, 3) OVER w,
                 lag(result, 2) OVER w, lag(result, 1) OVER w) AS form,
       (row_number() OVER w - 1)::BIGINT AS matches_before
FROM team_match_rows
WINDOW w AS (PARTITION BY Team ORDER BY match_date, Match_ID)
