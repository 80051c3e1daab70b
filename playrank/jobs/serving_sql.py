"""DuckDB SQL reference queries for the `serving` jobs with exact results."""

from playrank.jobs.common_sql import (
    ARTIST_TRACKS,
    LOOKUP_LISTS,
    RANKED_CANDIDATES,
    SAVED_MODEL,
    SCORE,
    VALID_RATINGS,
)

REQUESTED_SCORES = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}
SELECT request_id, list_pos, user_id, artist_id, artist_name, {SCORE} AS score, n_ratings
FROM (
    SELECT request_id, user_id, unnest(artist_ids) AS artist_id,
           (generate_subscripts(artist_ids, 1) - 1)::INT AS list_pos
    FROM score_requests
) JOIN tastes USING (user_id) JOIN traits USING (artist_id) JOIN artists USING (artist_id) JOIN counts USING (artist_id)
"""

TOP_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES}
SELECT user_id, rank, artist_id, artist_name, score, n_ratings FROM candidates WHERE rank <= 21
"""

TOP_N_RESPONSES = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {SCORE} DESC, artist_id)::INT AS rank,
       user_id, artist_id, artist_name, {SCORE} AS score, n_ratings
FROM (SELECT * FROM score_requests JOIN tastes USING (user_id) WHERE top_n > 0) asked, eligible
WHERE EXISTS (SELECT 1 FROM used WHERE used.artist_id = eligible.artist_id AND used.user_id <> asked.user_id)
QUALIFY rank <= top_n
"""

PLAYABLE_PAGES = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES}, {LOOKUP_LISTS}, {ARTIST_TRACKS}
SELECT user_id, rank, artist_id, artist_name, track_id FROM candidates LEFT JOIN tracks USING (artist_name)
WHERE rank <= 20
"""

TOP_AUDIENCES = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES}
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id)::INT AS rank, user_id, score
FROM (SELECT * EXCLUDE (rank) FROM candidates) QUALIFY rank <= 21
"""

COLD_START_LISTS = f"""
WITH {VALID_RATINGS},
visitors AS (
    SELECT user_id, list(DISTINCT artist_name) FILTER (kind = 'react') AS judged FROM reactions
    WHERE user_id NOT IN (SELECT user_id FROM user_factors) AND user_id IS NOT NULL GROUP BY user_id
),
popular AS (
    SELECT artist_id, min(artist_name) AS artist_name, count(*) AS n_ratings FROM used JOIN artists USING (artist_id)
    GROUP BY artist_id HAVING count(*) >= 25
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, artist_id)::INT AS rank,
       artist_id, artist_name, n_ratings
FROM (SELECT * FROM visitors, popular WHERE list_contains(judged, artist_name) IS NOT TRUE)
ANTI JOIN used USING (user_id, artist_id) QUALIFY rank <= 21
"""
