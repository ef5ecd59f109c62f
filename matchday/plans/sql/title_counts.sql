-- uses: division_champions
SELECT Div, Team, count(*)::BIGINT AS titles, min(Season)::INTEGER AS first_title,
       max(Season)::INTEGER AS last_title
FROM division_champions GROUP BY Div, Team
