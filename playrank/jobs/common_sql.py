"""DuckDB SQL fragments shared by the other `*_sql` modules. Most constants are common table expressions (CTEs)."""


def parse_integer_sql(text: str) -> str:
    """Return SQL that parses the expression `text` as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS BIGINT) END"


def parse_decimal_sql(text: str) -> str:
    """Return SQL that parses the expression `text` as a finite double, or null if invalid."""
    number = f"try_cast(trim({text}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number}) THEN {number} END"


SCALED_RATING = "CAST(printf('%.2f', 10 * plays::DOUBLE / nullif(baseline, 0)::DOUBLE) AS DOUBLE) + 0.0"

VALID_RATINGS = """used AS (
    SELECT user_id, artist_id, rating FROM ratings
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND isfinite(rating)
), counts AS (
    SELECT artist_id, count(*) AS n_ratings FROM used GROUP BY artist_id
)"""

KEYED_LOG = """keyed AS (
    SELECT seq, coalesce(user_key, '') AS user_key, coalesce(artist_key, '') AS artist_key, artist_name, plays
    FROM play_log
)"""

RUN_HEADS = """runs AS (
    SELECT user_key, count(*) AS n_runs, first(plays ORDER BY seq DESC) AS head_plays
    FROM (SELECT * FROM keyed QUALIFY user_key IS DISTINCT FROM lag(user_key) OVER (ORDER BY seq))
    GROUP BY user_key
)"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

CSV_RECORDS = f"""records AS (
    SELECT seq, file_name, list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
    ) AS fields
    FROM file_lines WHERE regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*')
)"""

ACCEPTED_REACTIONS = """named AS (
    SELECT artist_name, min(artist_id) AS artist_id FROM artists GROUP BY artist_name
), accepted AS (
    SELECT DISTINCT seq, ts, user_id, artist_id, liked, if(liked, 8, 2)::DOUBLE AS rating
    FROM reactions JOIN named USING (artist_name)
    WHERE kind = 'react' AND user_id IS NOT NULL AND liked IS NOT NULL
), latest AS (
    SELECT user_id, artist_id, arg_max(rating, seq) AS rating, max(seq) AS seq, count(*) AS n_reactions
    FROM accepted GROUP BY user_id, artist_id
)"""

PLACED_REQUESTS = """sessions AS (
    SELECT *, count(*) FILTER (kind = 'start') OVER (PARTITION BY user_id ORDER BY seq) AS session_no
    FROM (
        SELECT DISTINCT seq, ts, user_id, kind, liked FROM reactions
        WHERE kind IN ('start', 'react') AND user_id IS NOT NULL
    )
), numbered AS (
    SELECT *, count(*) FILTER (kind = 'react') OVER (PARTITION BY user_id, session_no ORDER BY seq) AS reaction_no
    FROM sessions
), placed AS (
    SELECT *, (nullif(reaction_no, 0) - 1) // 20 AS page, ((nullif(reaction_no, 0) - 1) % 20)::INT AS slot
    FROM numbered
)"""

_IS_VALID_VECTOR = (
    "len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10"
)

SAVED_MODEL = f"""tastes AS (
    SELECT user_id, features::DOUBLE[] AS taste FROM user_factors WHERE {_IS_VALID_VECTOR}
), traits AS (
    SELECT artist_id, features::DOUBLE[] AS trait FROM artist_factors WHERE {_IS_VALID_VECTOR}
), eligible AS (
    SELECT * FROM artists JOIN traits USING (artist_id) JOIN counts USING (artist_id) WHERE n_ratings >= 25
)"""

SCORE = "(" + " + ".join(f"taste[{i}] * trait[{i}]" for i in range(1, 11)) + ")"

RANKED_CANDIDATES = f"""candidates AS (
    SELECT user_id, artist_id, artist_name, n_ratings, {SCORE} AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY {SCORE} DESC, artist_id)::INT AS rank
    FROM (SELECT * FROM tastes, eligible) ANTI JOIN used USING (user_id, artist_id)
)"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

LATEST_POSTS = """logs AS (
    SELECT * FROM feedback_posts WHERE body <> '' QUALIFY post_id = max(post_id) OVER (PARTITION BY user_id)
)"""


def valid_feedback_lines_sql(posts_table: str) -> str:
    """Return a subquery that extracts valid feedback lines from the `body` column of `posts_table`."""
    artist, rating = (
        f"trim(split_part(line, ',', {i}), {WHITE_SPACE})" for i in (1, 2)
    )
    return f"""(
    SELECT * FROM (
        SELECT *, {parse_integer_sql(artist)} AS artist_id, {parse_decimal_sql(rating)} AS rating
        FROM (
            SELECT * EXCLUDE (body, lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
            FROM (SELECT *, string_split(body, chr(10)) AS lines FROM {posts_table})
        )
    ) WHERE artist_id IS NOT NULL AND rating IS NOT NULL
)"""


NODE_ENTRIES = """elements AS (
    SELECT request_id, user_id, node, unnest(list) AS entry, generate_subscripts(list, 1) AS place
    FROM (
        SELECT DISTINCT request_id, user_id, node, json_extract(if(json_valid(body), body, NULL), '$[*]') AS list
        FROM node_replies
    )
), entries AS (
    SELECT request_id, user_id, node, place, entry ->> 0 AS artist_name,
           try_cast(entry ->> 1 AS DOUBLE) AS score, try_cast(entry ->> 2 AS BIGINT) AS n_ratings
    FROM elements
    WHERE json_array_length(entry) = 3 AND json_type(entry, '$[0]') = 'VARCHAR'
      AND json_type(entry, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(entry, '$[2]') IN ('BIGINT', 'UBIGINT') AND try_cast(entry ->> 2 AS BIGINT) IS NOT NULL
)"""

LOOKUP_LISTS = """documents_with_path AS (
    SELECT *, if(json_valid(body), body, NULL) AS document,
           CASE WHEN endpoint = 'search' THEN '$.artists.items' WHEN endpoint = 'top_tracks' THEN '$.tracks'
                WHEN endpoint IN ('albums', 'album_tracks') THEN '$.items' END AS path
    FROM lookup_replies
), lookup_lists AS (
    SELECT reply_id, endpoint, lookup_key, list_transform(
        json_extract(json_extract(document, path), '$[*]'),
        lambda entry: CASE WHEN json_type(entry, '$.id') = 'VARCHAR' THEN entry ->> '$.id' END
    ) AS ids
    FROM documents_with_path WHERE json_type(document, path) = 'ARRAY'
)"""

ARTIST_TRACKS = """answers AS (
    SELECT endpoint, lookup_key, first(ids[1] ORDER BY reply_id DESC) AS id FROM lookup_lists GROUP BY ALL
), tracks AS (
    SELECT searched.lookup_key AS artist_name, hit.id AS service_artist_id, coalesce(top.id, song.id) AS track_id,
           CASE WHEN top.id IS NOT NULL THEN 'top_track' WHEN song.id IS NOT NULL THEN 'album' END AS via
    FROM (SELECT DISTINCT lookup_key FROM lookup_replies WHERE endpoint = 'search') searched
    LEFT JOIN answers hit ON hit.endpoint = 'search' AND hit.lookup_key = searched.lookup_key
    LEFT JOIN answers top ON top.endpoint = 'top_tracks' AND top.lookup_key = hit.id
    LEFT JOIN answers album ON album.endpoint = 'albums' AND album.lookup_key = hit.id
    LEFT JOIN answers song ON song.endpoint = 'album_tracks' AND song.lookup_key = album.id
)"""
