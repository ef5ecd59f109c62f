-- uses: curated_matches
SELECT team_a, team_b, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE winner = team_a)::BIGINT AS a_wins,
       count(*) FILTER (WHERE winner = team_b)::BIGINT AS b_wins,
       count(*) FILTER (WHERE FTR = 'D')::BIGINT AS draws,
       sum(a_goals)::BIGINT AS a_goals, sum(b_goals)::BIGINT AS b_goals
FROM (
    SELECT least(HomeTeam, AwayTeam) AS team_a, greatest(HomeTeam, AwayTeam) AS team_b, FTR,
           CASE FTR WHEN 'H' THEN HomeTeam WHEN 'A' THEN AwayTeam END AS winner,
           CASE WHEN HomeTeam < AwayTeam THEN FTHG ELSE FTAG END AS a_goals,
           CASE WHEN HomeTeam < AwayTeam THEN FTAG ELSE FTHG END AS b_goals
    FROM curated_matches
) GROUP BY team_a, team_b
