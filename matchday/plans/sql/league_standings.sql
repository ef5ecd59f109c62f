-- D1 season tables 2000-2015: every kept row counts, names compared exactly, teams
-- need a home and an away match; rates rounded half-up on the decimal text of the double.
WITH m AS (
    SELECT Season, HomeTeam, AwayTeam, FTHG, FTAG, FTR
    FROM match_results
    WHERE Div = 'D1' AND Season BETWEEN 2000 AND 2015
), home AS (
    SELECT Season, HomeTeam AS Team,
           count(*) AS HomeGamesPlayed,
           count(*) FILTER (WHERE FTR = 'H') AS TotalHomeWin,
           count(*) FILTER (WHERE FTR = 'A') AS TotalHomeLoss,
           count(*) FILTER (WHERE FTR = 'D') AS TotalHomeTie,
           sum(FTHG) AS HomeScoredGoals,
           sum(FTAG) AS HomeAgainstGoals
    FROM m WHERE HomeTeam IS NOT NULL
    GROUP BY Season, HomeTeam
), away AS (
    SELECT Season, AwayTeam AS Team,
           count(*) AS AwayGamesPlayed,
           count(*) FILTER (WHERE FTR = 'A') AS TotalAwayWin,
           count(*) FILTER (WHERE FTR = 'H') AS TotalAwayLoss,
           count(*) FILTER (WHERE FTR = 'D') AS TotalAwayTie,
           sum(FTAG) AS AwayScoredGoals,
           sum(FTHG) AS AwayAgainstGoals
    FROM m WHERE AwayTeam IS NOT NULL
    GROUP BY Season, AwayTeam
), t AS (
    SELECT h.Season, h.Team,
           HomeGamesPlayed, TotalHomeWin, TotalHomeLoss, TotalHomeTie, HomeScoredGoals, HomeAgainstGoals,
           AwayGamesPlayed, TotalAwayWin, TotalAwayLoss, TotalAwayTie, AwayScoredGoals, AwayAgainstGoals,
           HomeGamesPlayed + AwayGamesPlayed AS TotalGames,
           TotalHomeWin + TotalAwayWin AS Win,
           TotalHomeLoss + TotalAwayLoss AS Loss,
           TotalHomeTie + TotalAwayTie AS Tie,
           HomeScoredGoals + AwayScoredGoals AS GoalsScored,
           HomeAgainstGoals + AwayAgainstGoals AS GoalsAgainst
    FROM home h JOIN away a ON h.Season = a.Season AND h.Team = a.Team
), r AS (
    SELECT *,
           GoalsScored - GoalsAgainst AS GoalDifferentials,
           round(((Win / TotalGames) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS WinPercentage,
           round((GoalsScored / TotalGames)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS GoalsPerGame,
           round((GoalsAgainst / TotalGames)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS GoalsAgainstPerGame
    FROM t
)
SELECT Season::INTEGER AS Season, Team,
       HomeGamesPlayed::BIGINT AS HomeGamesPlayed, TotalHomeWin::BIGINT AS TotalHomeWin,
       TotalHomeLoss::BIGINT AS TotalHomeLoss, TotalHomeTie::BIGINT AS TotalHomeTie,
       HomeScoredGoals::BIGINT AS HomeScoredGoals, HomeAgainstGoals::BIGINT AS HomeAgainstGoals,
       AwayGamesPlayed::BIGINT AS AwayGamesPlayed, TotalAwayWin::BIGINT AS TotalAwayWin,
       TotalAwayLoss::BIGINT AS TotalAwayLoss, TotalAwayTie::BIGINT AS TotalAwayTie,
       AwayScoredGoals::BIGINT AS AwayScoredGoals, AwayAgainstGoals::BIGINT AS AwayAgainstGoals,
       TotalGames::BIGINT AS TotalGames, Win::BIGINT AS Win, Loss::BIGINT AS Loss, Tie::BIGINT AS Tie,
       GoalsScored::BIGINT AS GoalsScored, GoalsAgainst::BIGINT AS GoalsAgainst,
       GoalDifferentials::BIGINT AS GoalDifferentials,
       WinPercentage, GoalsPerGame, GoalsAgainstPerGame,
       row_number() OVER (
           PARTITION BY Season
           ORDER BY WinPercentage DESC NULLS LAST, GoalDifferentials DESC NULLS LAST, Team ASC NULLS LAST
       )::INTEGER AS TeamPosition
FROM r
