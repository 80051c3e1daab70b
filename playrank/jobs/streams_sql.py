"""DuckDB SQL reference queries for the state of the exact `streams` jobs after all input is processed."""

from playrank.jobs.common_sql import (
    ACCEPTED_REACTIONS,
    LATEST_POSTS,
    PLACED_REQUESTS,
    SCALED_RATING,
    VALID_RATINGS,
    valid_feedback_lines_sql,
)
from playrank.jobs.nodes_sql import MERGED_LISTS

CURRENT_FEEDBACK = f"WITH {ACCEPTED_REACTIONS} SELECT * FROM latest"

ARTIST_SUPPORT = f"""
WITH {VALID_RATINGS}, {ACCEPTED_REACTIONS}
SELECT artist_id, count(seq) AS n_streamed, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) >= 25 AS supported
FROM (SELECT artist_id, rating, seq FROM accepted UNION ALL SELECT artist_id, rating, NULL FROM used) GROUP BY artist_id
"""

DAILY_CHARTS = f"""
WITH {ACCEPTED_REACTIONS}
SELECT chart_day, row_number() OVER (PARTITION BY chart_day ORDER BY n_likes DESC, artist_id)::INT AS rank,
       artist_id, n_likes, n_dislikes
FROM (
    SELECT ts::DATE AS chart_day, artist_id, count(*) FILTER (liked) AS n_likes,
           count(*) FILTER (NOT liked) AS n_dislikes
    FROM accepted GROUP BY ALL
) WHERE n_likes > 0 QUALIFY rank <= 21
"""

PLAYLIST_CURSORS = f"""
WITH {PLACED_REQUESTS}
SELECT user_id, session_no, reaction_no, page, slot, seq AS last_seq FROM placed
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
"""

POSTED_RATINGS = f"""
WITH {LATEST_POSTS}
SELECT user_id, artist_id, arg_max(rating, line_no) AS rating, count(*) AS n_lines, post_id
FROM {valid_feedback_lines_sql("logs")} GROUP BY user_id, artist_id, post_id
"""

PLAY_RATINGS = f"""
SELECT seq, user_key, artist_key, baseline, {SCALED_RATING} AS rating
FROM (
    SELECT seq, coalesce(user_key, '') AS user_key, artist_key, plays,
           max(plays) OVER (PARTITION BY coalesce(user_key, '')) AS baseline
    FROM play_log
) WHERE plays IS NOT NULL AND baseline <> 0
"""

COMPLETE_MERGED_LISTS = f"""
WITH complete AS (
    SELECT * FROM node_replies WHERE node BETWEEN 0 AND 3
    QUALIFY count(DISTINCT node) OVER (PARTITION BY request_id, user_id) = 4
)
SELECT * FROM (WITH node_replies AS (SELECT * FROM complete) SELECT * FROM ({MERGED_LISTS}))
"""
