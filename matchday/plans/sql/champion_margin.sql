-- uses: all_division_standings
SELECT a.Div, a.Season, a.Team AS champion, b.Team AS runner_up,
       a.WinPercentage - b.WinPercentage AS win_pct_gap,
       a.GoalDifferentials - b.GoalDifferentials AS goal_diff_gap
FROM all_division_standings a
JOIN all_division_standings b ON a.Div = b.Div AND a.Season = b.Season
WHERE a.TeamPosition = 1 AND b.TeamPosition = 2
