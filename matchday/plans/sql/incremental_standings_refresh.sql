-- uses: league_standings
SELECT * FROM league_standings
