-- uses: team_match_rows
WITH g AS (
    SELECT Div, Season, Team, count(*) AS Played,
           count(*) FILTER (WHERE result = 'W') AS Win,
           count(*) FILTER (WHERE result = 'L') AS Loss,
           count(*) FILTER (WHERE result = 'D') AS Tie,
           sum(scored) AS GoalsScored, sum(against) AS GoalsAgainst
    FROM team_match_rows GROUP BY Div, Season, Team
), r AS (
    SELECT *, GoalsScored - GoalsAgainst AS GoalDifferentials,
           round(((Win / Played) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS WinPercentage
    FROM g
)
SELECT Div, Season::INTEGER AS Season, Team, Played::BIGINT AS Played, Win::BIGINT AS Win,
       Loss::BIGINT AS Loss, Tie::BIGINT AS Tie, GoalsScored::BIGINT AS GoalsScored,
       GoalsAgainst::BIGINT AS GoalsAgainst, GoalDifferentials::BIGINT AS GoalDifferentials,
       WinPercentage,
       row_number() OVER (PARTITION BY Div, Season
                          ORDER BY WinPercentage DESC, GoalDifferentials DESC, Team ASC)::INTEGER AS TeamPosition
FROM r
