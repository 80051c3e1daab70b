"""DuckDB reference queries for the `feedback` jobs."""

from playrank.jobs.common_sql import (
    ACCEPTED_REACTIONS,
    LATEST_POSTS,
    VALID_RATINGS,
    WHITE_SPACE,
    valid_feedback_lines_sql,
)

RESOLVED_REACTIONS = f"""
WITH {ACCEPTED_REACTIONS}
SELECT DISTINCT seq, user_id, artist_id, (CASE liked WHEN true THEN 8 WHEN false THEN 2 END)::DOUBLE AS rating,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN artist_id IS NULL THEN 'unknown_artist'
            WHEN liked IS NULL THEN 'no_verdict' ELSE 'accepted' END AS status
FROM reactions LEFT JOIN named USING (artist_name) WHERE kind = 'react'
"""

CURRENT_RATINGS = (
    f"WITH {ACCEPTED_REACTIONS} SELECT user_id, artist_id, rating, seq FROM latest"
)

FEEDBACK_LOG_LINES = f"""
WITH {ACCEPTED_REACTIONS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS line_no,
       'user_' || user_id || '_new_ratings.file' AS file_name, artist_id || if(liked, ',8', ',2') AS line
FROM accepted
"""

UPSERTED_RATINGS = f"""
WITH {VALID_RATINGS}, {ACCEPTED_REACTIONS}
SELECT *, 'kept' AS origin FROM used ANTI JOIN latest USING (user_id, artist_id)
UNION ALL SELECT user_id, artist_id, rating, 'updated' FROM latest SEMI JOIN used USING (user_id, artist_id)
UNION ALL SELECT user_id, artist_id, rating, 'inserted' FROM latest ANTI JOIN used USING (user_id, artist_id)
"""

PARSED_POSTS = f"""
WITH stripped AS (
    SELECT *, len(string_split(body, chr(10))) AS n_lines
    FROM (SELECT post_id, user_id, trim(body, {WHITE_SPACE}) AS body FROM feedback_posts)
)
SELECT post_id, line_no, user_id, artist_id, rating, count(*) OVER (PARTITION BY post_id) = n_lines AS post_clean
FROM {valid_feedback_lines_sql("stripped")}
"""

FEEDBACK_FILE_RATINGS = rf"""
WITH files AS (
    SELECT file_name, body,
           try_cast(regexp_extract(file_name, '\Auser_([0-9]+)_new_ratings\.file\z', 1) AS BIGINT) AS user_id
    FROM feedback_posts WHERE body <> '' QUALIFY post_id = max(post_id) OVER (PARTITION BY file_name)
)
SELECT file_name, line_no, user_id, artist_id, rating FROM {valid_feedback_lines_sql("files")} WHERE user_id IS NOT NULL
"""

REFRESHED_ARTIST_STATS = f"""
WITH {VALID_RATINGS}, {LATEST_POSTS}
SELECT artist_id, count(*) FILTER (NOT added) AS n_before, count(*) FILTER (added) AS n_added, count(*) AS n_ratings,
       avg(rating) AS avg_rating, n_before < 25 AND n_ratings >= 25 AS newly_supported
FROM (
    SELECT artist_id, rating, false AS added FROM used
    UNION ALL SELECT artist_id, rating, true FROM {valid_feedback_lines_sql("logs")}
) GROUP BY artist_id
"""

RESENT_FEEDBACK_AUDIT = f"""
WITH {LATEST_POSTS}
SELECT artist_id, count(*) AS n_sent, avg(rating) AS avg_sent, count(*) FILTER (once) AS n_once,
       avg(rating) FILTER (once) AS avg_once
FROM (SELECT *, post_id IN (SELECT post_id FROM logs) AS once FROM {valid_feedback_lines_sql("feedback_posts")}) GROUP BY artist_id
"""
