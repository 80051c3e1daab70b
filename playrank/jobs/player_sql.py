"""DuckDB reference queries for the `player` jobs."""

from playrank.jobs.common_sql import (
    ACCEPTED_REACTIONS,
    PLACED_REQUESTS,
    RANKED_CANDIDATES,
    SAVED_MODEL,
    VALID_RATINGS,
)

POSITIONS = f"""
WITH {PLACED_REQUESTS}
SELECT seq, user_id, session_no, reaction_no, page, slot, coalesce(slot = 0, false) AS refresh FROM placed
"""

SESSION_SUMMARIES = f"""
WITH {PLACED_REQUESTS}
SELECT user_id, session_no, min(ts) AS first_ts, max(ts) AS last_ts, max(reaction_no) AS n_reactions,
       count(*) FILTER (kind = 'react' AND liked) AS n_likes,
       count(*) FILTER (kind = 'react' AND NOT liked) AS n_dislikes, count(DISTINCT page) AS n_pages
FROM placed GROUP BY user_id, session_no
"""

LIKE_RATES = f"""
WITH {PLACED_REQUESTS}
SELECT served_rank, count(*) AS n_reactions, count(*) FILTER (liked) AS n_likes,
       count(*) FILTER (NOT liked) AS n_dislikes, avg(liked::INT) AS like_rate
FROM (SELECT *, coalesce(lag(slot + 1) OVER (PARTITION BY user_id ORDER BY seq), 0) AS served_rank FROM placed)
WHERE kind = 'react' GROUP BY served_rank
"""

SERVED_ARTISTS = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES}, {PLACED_REQUESTS}
SELECT seq, user_id, rank, artist_id, if(kind = 'start', 'magica', artist_name) AS artist_name
FROM (SELECT *, slot + 1 AS rank FROM placed) LEFT JOIN candidates USING (user_id, rank)
"""

REFRESHED_PAGES = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES}, {PLACED_REQUESTS}, {ACCEPTED_REACTIONS}
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY score DESC, artist_id)::INT AS rank, user_id, artist_id
FROM (SELECT seq, user_id, artist_id, score FROM placed JOIN candidates USING (user_id) WHERE slot = 0) offer
WHERE NOT EXISTS (
    SELECT 1 FROM accepted a WHERE a.user_id = offer.user_id AND a.artist_id = offer.artist_id AND a.seq <= offer.seq
) QUALIFY rank <= 20
"""
