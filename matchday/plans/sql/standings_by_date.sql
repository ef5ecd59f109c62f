-- uses: team_match_rows
WITH d AS (
    SELECT Div, Season, Team, match_date, count(*) AS played,
           count(*) FILTER (WHERE result = 'W') AS wins,
           count(*) FILTER (WHERE result = 'D') AS draws,
           count(*) FILTER (WHERE result = 'L') AS losses,
           sum(scored) AS goals_for, sum(against) AS goals_against
    FROM team_match_rows GROUP BY ALL
)
SELECT Div, Season, Team, match_date,
       sum(played) OVER w::BIGINT AS played, sum(wins) OVER w::BIGINT AS wins,
       sum(draws) OVER w::BIGINT AS draws, sum(losses) OVER w::BIGINT AS losses,
       sum(goals_for) OVER w::BIGINT AS goals_for, sum(goals_against) OVER w::BIGINT AS goals_against,
       (3 * sum(wins) OVER w + sum(draws) OVER w)::BIGINT AS points
FROM d
WINDOW w AS (PARTITION BY Div, Season, Team ORDER BY match_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
