"""DuckDB SQL reference queries for the `preparation` jobs."""

from playrank.jobs.common_sql import (
    CSV_RECORDS,
    KEYED_LOG,
    RUN_HEADS,
    SCALED_RATING,
    VALID_RATINGS,
    parse_decimal_sql,
    parse_integer_sql,
)

_ENCODED = """encoded AS (
    SELECT *, dense_rank() OVER (ORDER BY user_seq) - 1 AS user_id,
           dense_rank() OVER (ORDER BY artist_seq) - 1 AS artist_id
    FROM (
        SELECT *, min(seq) OVER (PARTITION BY user_key) AS user_seq,
               min(seq) OVER (PARTITION BY artist_key) AS artist_seq
        FROM keyed
    )
)"""

RATED_PLAYS = f"""
WITH {KEYED_LOG}, {_ENCODED},
baselines AS (SELECT user_id, max(plays) AS baseline FROM encoded GROUP BY user_id),
names AS (SELECT artist_id, arg_max(artist_name, seq) AS name FROM encoded WHERE artist_name <> '' GROUP BY artist_id)
SELECT seq, user_id, artist_id, name AS artist_name, {SCALED_RATING} AS rating
FROM encoded JOIN baselines USING (user_id) LEFT JOIN names USING (artist_id)
WHERE plays IS NOT NULL AND baseline <> 0
"""

CONVERTED_PLAY_LINES = f"""
WITH split AS (SELECT seq, string_split(line, chr(9)) AS f FROM file_lines WHERE file_name = 'plays.tsv'),
checked AS (SELECT seq, if(len(f) = 4 AND (f[4] = '' OR {parse_integer_sql("f[4]")} IS NOT NULL), f, NULL) AS g FROM split)
SELECT seq, g IS NOT NULL AS ok, nullif(g[1], '') AS user_key, nullif(g[2], '') AS artist_key,
       nullif(g[3], '') AS artist_name, {parse_integer_sql("g[4]")} AS plays,
       array_to_string(list_transform(
           g[1:3], lambda v: if(regexp_matches(v, '[,"\\r\\n]'), '"' || replace(v, '"', '""') || '"', v)
       ), ',') || ',' || coalesce(({parse_integer_sql("g[4]")})::VARCHAR, '') AS csv_line
FROM checked
"""

ENCODED_PLAYS = f"WITH {KEYED_LOG}, {_ENCODED} SELECT seq, user_id, artist_id, artist_name, plays FROM encoded"

RUN_HEAD_RATINGS = f"""
WITH {KEYED_LOG}, {RUN_HEADS}
SELECT * EXCLUDE (plays), {SCALED_RATING} AS rating FROM (
    SELECT seq, runs.user_key, artist_key, artist_name, head_plays AS baseline, plays
    FROM play_log JOIN runs ON coalesce(play_log.user_key, '') = runs.user_key
)
"""

EXTENDED_DICTIONARIES = f"""
WITH {KEYED_LOG},
exports AS (
    SELECT false AS is_new, seq, user_key, artist_key FROM keyed
    UNION ALL
    SELECT true, seq, f[1], f[2]
    FROM (SELECT seq, string_split(line, chr(9)) AS f FROM file_lines WHERE file_name = 'plays.tsv') WHERE len(f) = 4
),
first_seen AS (
    SELECT * FROM (
        SELECT 'user' AS side, user_key AS source_key, is_new, seq FROM exports
        UNION ALL SELECT 'artist', artist_key, is_new, seq FROM exports
    ) QUALIFY row_number() OVER (PARTITION BY side, source_key ORDER BY is_new, seq) = 1
)
SELECT side, source_key, row_number() OVER (PARTITION BY side ORDER BY is_new, seq) - 1 AS id, is_new FROM first_seen
"""

CLEAN_RATING_LINES = f"""
WITH {CSV_RECORDS}
SELECT * FROM (
    SELECT seq, {parse_integer_sql("fields[1]")} AS user_id, {parse_integer_sql("fields[2]")} AS artist_id, {parse_decimal_sql("fields[3]")} AS rating
    FROM records WHERE file_name = 'ratings.csv'
) WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND rating IS NOT NULL
"""

DELIVERED_LINES = f"""
WITH {CSV_RECORDS}, typed AS (
    SELECT seq, file_name, line, file_name = 'ratings.csv' AS is_rating, {parse_integer_sql("fields[1]")} AS first_id,
        {parse_integer_sql("fields[2]")} AS second_id, nullif(fields[2], '') AS name, {parse_decimal_sql("fields[3]")} AS grade
    FROM file_lines LEFT JOIN records USING (seq, file_name) WHERE file_name IN ('ratings.csv', 'artists.csv')
), judged AS (
    SELECT *, CASE
        WHEN line = if(is_rating, 'user,artist,rating', 'artist,name') THEN 'header'
        WHEN first_id IS NULL OR if(is_rating, second_id IS NULL OR grade IS NULL, name IS NULL) THEN 'rejected'
        WHEN NOT is_rating AND seq < max(seq) OVER (PARTITION BY file_name, first_id, name IS NULL) THEN 'superseded'
        ELSE 'loaded'
    END AS status FROM typed
), loaded AS (
    SELECT seq, if(is_rating, first_id, NULL) AS user_id, if(is_rating, second_id, first_id) AS artist_id,
        if(is_rating, grade, NULL) AS rating
    FROM judged WHERE status = 'loaded'
), names AS (
    SELECT first_id AS artist_id, name AS artist_name FROM judged WHERE status = 'loaded' AND NOT is_rating
)
SELECT seq, file_name, status, user_id, artist_id, artist_name, rating
FROM judged LEFT JOIN loaded USING (seq) LEFT JOIN names USING (artist_id)
"""

TAGGED_RATINGS = f"WITH {VALID_RATINGS} SELECT *, 1 AS genre FROM used"

HASHED_EMAILS = (
    "SELECT seq, sha1(line) AS user_key FROM file_lines WHERE file_name = 'emails.txt'"
)
