-- uses: team_match_rows
SELECT Div, Season, Team, count(*)::BIGINT AS played,
       count(*) FILTER (WHERE against = 0)::BIGINT AS clean_sheets,
       count(*) FILTER (WHERE scored = 0)::BIGINT AS failed_to_score
FROM team_match_rows GROUP BY Div, Season, Team
