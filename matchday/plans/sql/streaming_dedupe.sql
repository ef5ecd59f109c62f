-- uses: dedupe_match_rows
SELECT * FROM dedupe_match_rows
