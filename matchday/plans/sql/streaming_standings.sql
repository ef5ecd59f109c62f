-- uses: standings_by_points
SELECT * FROM standings_by_points
