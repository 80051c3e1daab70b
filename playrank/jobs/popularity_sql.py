"""DuckDB reference queries for the `popularity` jobs."""

from playrank.jobs.common_sql import VALID_RATINGS

ARTIST_STATS = f"""
WITH {VALID_RATINGS}
SELECT artist_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) >= 25 AS supported
FROM used GROUP BY artist_id
"""

POPULARITY_RANKING = """
SELECT artist_id, count(ratings.artist_id) AS n_ratings,
       row_number() OVER (ORDER BY count(ratings.artist_id) DESC, artist_id) AS rank
FROM (SELECT artist_id FROM artists UNION SELECT artist_id FROM ratings WHERE artist_id IS NOT NULL)
LEFT JOIN ratings USING (artist_id) GROUP BY artist_id
"""

CANDIDATE_COUNTS = f"""
WITH {VALID_RATINGS},
raters AS (SELECT artist_id, min(user_id) AS lowest, max(user_id) AS highest, count(*) AS n FROM used GROUP BY 1)
SELECT user_id, count(rated) AS n_rated, count(*) FILTER (lowest <> user_id OR highest <> user_id) AS n_peer,
       count(*) FILTER (rated IS NULL) AS n_unseen, count(*) FILTER (rated IS NULL AND n >= 25) AS n_unseen_supported
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM used), raters)
LEFT JOIN (SELECT DISTINCT user_id, artist_id, true AS rated FROM used) USING (user_id, artist_id)
GROUP BY user_id
"""

CO_RATED_ARTISTS = f"""
WITH {VALID_RATINGS},
links AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS n_listeners
    FROM (SELECT DISTINCT user_id, artist_id FROM used JOIN counts USING (artist_id) WHERE n_ratings >= 25)
)
SELECT a.artist_id, row_number() OVER (PARTITION BY a.artist_id ORDER BY count(*) DESC, b.artist_id)::INT AS rank,
       b.artist_id AS other_id, count(*) AS n_shared, count(*) / (a.n_listeners + b.n_listeners - count(*)) AS jaccard
FROM links a JOIN links b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
GROUP BY a.artist_id, b.artist_id, a.n_listeners, b.n_listeners QUALIFY rank <= 10
"""
