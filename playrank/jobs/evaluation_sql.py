"""DuckDB reference queries for the `evaluation` jobs that use the saved model."""

from playrank.jobs.common_sql import (
    ACCEPTED_REACTIONS,
    RANKED_CANDIDATES,
    SAVED_MODEL,
    SCORE,
    VALID_RATINGS,
)

ERRORS_PER_ARTIST = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}
SELECT artist_id, count(*) AS n_ratings, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (
    SELECT artist_id, {SCORE} - rating AS miss
    FROM used LEFT JOIN tastes USING (user_id) LEFT JOIN traits USING (artist_id)
) GROUP BY artist_id
"""

LIST_HITS = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES}, {ACCEPTED_REACTIONS}
SELECT user_id, count(*) AS n_liked, count(*) FILTER (rank <= 21) AS n_hits, n_hits / n_liked AS recall,
       min(rank) FILTER (rank <= 21) AS first_hit_rank
FROM candidates SEMI JOIN (SELECT * FROM accepted WHERE liked) USING (user_id, artist_id) GROUP BY user_id
"""

REPEATED_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL},
listed AS (
    SELECT user_id, own IS NOT NULL AS repeated,
           row_number() OVER (PARTITION BY user_id ORDER BY {SCORE} DESC, artist_id)::INT AS rank
    FROM (SELECT * FROM tastes, eligible)
    LEFT JOIN (SELECT user_id, artist_id, count(*) AS own FROM used GROUP BY ALL) USING (user_id, artist_id)
    WHERE coalesce(own, 0) < n_ratings QUALIFY rank <= 21
)
SELECT user_id, count(*) AS n_listed, count(*) FILTER (repeated) AS n_repeated,
       min(rank) FILTER (NOT repeated) AS first_new_rank
FROM listed GROUP BY user_id
"""

EXPOSURE = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES}
SELECT artist_id, n_ratings, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank
FROM eligible LEFT JOIN (SELECT artist_id, rank FROM candidates WHERE rank <= 21) USING (artist_id)
GROUP BY artist_id, n_ratings
"""
