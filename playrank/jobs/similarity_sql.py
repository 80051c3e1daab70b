"""DuckDB SQL reference query for the `similarity` job with exact results."""

from playrank.jobs.common_sql import SAVED_MODEL, VALID_RATINGS

NEAREST_ARTISTS = f"""
WITH {VALID_RATINGS}, {SAVED_MODEL},
sized AS (SELECT *, sqrt(list_dot_product(trait, trait)) AS norm FROM eligible WHERE norm > 0),
cosines AS (
    SELECT a.artist_id, b.artist_id AS other_id, b.artist_name AS other_name,
           list_dot_product(a.trait, b.trait) / (a.norm * b.norm) AS similarity
    FROM sized a JOIN sized b ON a.artist_id <> b.artist_id
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY round(similarity, 9) DESC, other_id)::INT AS rank,
       other_id, other_name, similarity
FROM cosines QUALIFY rank <= 10
"""
