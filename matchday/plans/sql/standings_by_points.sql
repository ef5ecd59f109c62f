-- uses: all_division_standings
SELECT Div, Season, Team, Played, Win, Tie, Loss, GoalsScored, GoalDifferentials,
       (3 * Win + Tie)::BIGINT AS Points,
       row_number() OVER (PARTITION BY Div, Season
                          ORDER BY 3 * Win + Tie DESC, GoalDifferentials DESC, GoalsScored DESC, Team ASC)::INTEGER AS Position
FROM all_division_standings
