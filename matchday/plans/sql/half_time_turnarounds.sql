-- uses: curated_matches, latest_match_version
WITH usable AS (
    SELECT c.*, l.HTHG, l.HTAG
    FROM curated_matches c JOIN latest_match_version l USING (Match_ID)
    WHERE l.HTHG >= 0 AND l.HTHG <= c.FTHG AND l.HTAG >= 0 AND l.HTAG <= c.FTAG
), sides AS (
    SELECT Div, Season, HomeTeam AS Team, HTHG - HTAG AS lead, CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points FROM usable
    UNION ALL
    SELECT Div, Season, AwayTeam, HTAG - HTHG, CASE FTR WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM usable
)
SELECT Div, Season, Team, count(*) AS matches, count(*) FILTER (lead < 0) AS trailing, count(*) FILTER (lead > 0) AS leading,
       coalesce(sum(points) FILTER (lead < 0), 0)::BIGINT AS points_rescued,
       coalesce(sum(3 - points) FILTER (lead > 0), 0)::BIGINT AS points_lost
FROM sides GROUP BY ALL
