"""DuckDB SQL reference queries for the `tracks` jobs."""

from playrank.jobs.common_sql import ARTIST_TRACKS, LOOKUP_LISTS, VALID_RATINGS

LOOKUP_ENTRIES = f"""
WITH {LOOKUP_LISTS}
SELECT reply_id, (generate_subscripts(ids, 1) - 1)::INT AS list_pos, endpoint, lookup_key, unnest(ids) AS entry_id
FROM lookup_lists
"""

RESOLVED_TRACKS = f"""
WITH {LOOKUP_LISTS}, {ARTIST_TRACKS}
SELECT *, 'https://player.example/?uri=track%3A' || track_id AS url FROM tracks
"""

PENDING_LOOKUPS = f"""
WITH {VALID_RATINGS}, {LOOKUP_LISTS}, {ARTIST_TRACKS},
waiting AS (
    SELECT * FROM artists JOIN counts USING (artist_id) LEFT JOIN tracks USING (artist_name)
    WHERE n_ratings >= 25 AND track_id IS NULL
), calls AS (
    SELECT artist_id, n_ratings, 1 AS step, 'search' AS endpoint, artist_name AS lookup_key FROM waiting
    UNION ALL SELECT artist_id, n_ratings, 2, 'top_tracks', service_artist_id FROM waiting
    UNION ALL SELECT artist_id, n_ratings, 3, 'albums', service_artist_id FROM waiting
    UNION ALL SELECT artist_id, n_ratings, 4, 'album_tracks', id
    FROM waiting JOIN answers ON endpoint = 'albums' AND lookup_key = service_artist_id
)
SELECT endpoint, lookup_key, count(*) AS n_artists, sum(n_ratings)::BIGINT AS n_ratings
FROM (
    SELECT * FROM calls ANTI JOIN answers USING (endpoint, lookup_key) WHERE lookup_key IS NOT NULL
    QUALIFY step = min(step) OVER (PARTITION BY artist_id)
) GROUP BY endpoint, lookup_key
"""
