SELECT Match_ID, versions,
       f.h AS first_FTHG, f.a AS first_FTAG, f.r AS first_FTR,
       l.h AS last_FTHG, l.a AS last_FTAG, l.r AS last_FTR
FROM (
    SELECT Match_ID,
           count(DISTINCT {'h': FTHG, 'a': FTAG, 'r': FTR})::BIGINT AS versions,
           arg_min({'h': FTHG, 'a': FTAG, 'r': FTR}, loaded_at) AS f,
           arg_max({'h': FTHG, 'a': FTAG, 'r': FTR}, loaded_at) AS l
    FROM match_results GROUP BY Match_ID
) WHERE versions > 1
