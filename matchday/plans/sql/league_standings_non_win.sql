-- Library-variant D1 tables: outcomes from goals, every non-win a loss, full outer pairing
-- of venues (null teams never pair), null-as-zero totals, unrounded fraction rates.
WITH m AS (
    SELECT Season, HomeTeam, AwayTeam, FTHG, FTAG,
           CASE WHEN FTHG > FTAG THEN 1 ELSE 0 END AS hw,
           CASE WHEN FTHG < FTAG THEN 1 ELSE 0 END AS aw,
           CASE WHEN FTHG = FTAG THEN 1 ELSE 0 END AS tie
    FROM match_results
    WHERE Div = 'D1' AND Season BETWEEN 2000 AND 2015
), home AS (
    SELECT Season, HomeTeam AS Team, sum(hw) AS TotalHomeWin,
           count(*) FILTER (WHERE hw = 0) AS TotalHomeLoss, sum(tie) AS TotalHomeTie,
           sum(FTHG) AS HomeScoredGoals, sum(FTAG) AS HomeAgainstGoals
    FROM m GROUP BY Season, HomeTeam
), away AS (
    SELECT Season, AwayTeam AS Team, sum(aw) AS TotalAwayWin,
           count(*) FILTER (WHERE aw = 0) AS TotalAwayLoss, sum(tie) AS TotalAwayTie,
           sum(FTAG) AS AwayScoredGoals, sum(FTHG) AS AwayAgainstGoals
    FROM m GROUP BY Season, AwayTeam
), j AS (
    SELECT coalesce(h.Season, a.Season) AS Season, coalesce(h.Team, a.Team) AS Team,
           h.TotalHomeWin, h.TotalHomeLoss, h.TotalHomeTie, h.HomeScoredGoals, h.HomeAgainstGoals,
           a.TotalAwayWin, a.TotalAwayLoss, a.TotalAwayTie, a.AwayScoredGoals, a.AwayAgainstGoals
    FROM home h FULL OUTER JOIN away a ON h.Season = a.Season AND h.Team = a.Team
), t AS (
    SELECT *,
           coalesce(HomeScoredGoals, 0) + coalesce(AwayScoredGoals, 0) AS GoalsScored,
           coalesce(HomeAgainstGoals, 0) + coalesce(AwayAgainstGoals, 0) AS GoalsAgainst,
           coalesce(TotalHomeWin, 0) + coalesce(TotalAwayWin, 0) AS Win,
           coalesce(TotalHomeLoss, 0) + coalesce(TotalAwayLoss, 0) AS Loss,
           coalesce(TotalHomeTie, 0) + coalesce(TotalAwayTie, 0) AS Tie
    FROM j
), r AS (
    SELECT *, Win + Loss + Tie AS TotalGames, GoalsScored - GoalsAgainst AS GoalDifferentials,
           CASE WHEN Win + Loss + Tie > 0 THEN Win / (Win + Loss + Tie) ELSE 0.0 END AS WinPercentage,
           CASE WHEN Win + Loss + Tie > 0 THEN GoalsScored / (Win + Loss + Tie) ELSE 0.0 END AS GoalsPerGame,
           CASE WHEN Win + Loss + Tie > 0 THEN GoalsAgainst / (Win + Loss + Tie) ELSE 0.0 END AS GoalsAgainstPerGame
    FROM t
)
SELECT Season::INTEGER AS Season, Team,
       TotalHomeWin::BIGINT AS TotalHomeWin, TotalHomeLoss::BIGINT AS TotalHomeLoss,
       TotalHomeTie::BIGINT AS TotalHomeTie, HomeScoredGoals::BIGINT AS HomeScoredGoals,
       HomeAgainstGoals::BIGINT AS HomeAgainstGoals, TotalAwayWin::BIGINT AS TotalAwayWin,
       TotalAwayLoss::BIGINT AS TotalAwayLoss, TotalAwayTie::BIGINT AS TotalAwayTie,
       AwayScoredGoals::BIGINT AS AwayScoredGoals, AwayAgainstGoals::BIGINT AS AwayAgainstGoals,
       GoalsScored::BIGINT AS GoalsScored, GoalsAgainst::BIGINT AS GoalsAgainst,
       Win::BIGINT AS Win, Loss::BIGINT AS Loss, Tie::BIGINT AS Tie, TotalGames::BIGINT AS TotalGames,
       GoalDifferentials::BIGINT AS GoalDifferentials,
       WinPercentage::DOUBLE AS WinPercentage, GoalsPerGame::DOUBLE AS GoalsPerGame,
       GoalsAgainstPerGame::DOUBLE AS GoalsAgainstPerGame,
       row_number() OVER (
           PARTITION BY Season
           ORDER BY WinPercentage DESC NULLS LAST, GoalDifferentials DESC NULLS LAST, Team ASC NULLS LAST
       )::INTEGER AS TeamPosition
FROM r
