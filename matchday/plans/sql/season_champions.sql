-- uses: league_standings
SELECT * FROM league_standings WHERE TeamPosition = 1
