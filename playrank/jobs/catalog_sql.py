"""DuckDB reference queries for the `catalog` jobs."""

from playrank.jobs.common_sql import CSV_RECORDS, parse_integer_sql

_DELIVERY_CTE = f"""{CSV_RECORDS}, clean AS (
    SELECT * FROM (
        SELECT seq, {parse_integer_sql("fields[1]")} AS artist_id, fields[2] AS artist_name
        FROM records WHERE file_name = 'artists.csv'
    ) WHERE artist_id IS NOT NULL AND artist_name <> ''
), delivery AS (
    SELECT artist_id, arg_max(artist_name, seq) AS artist_name, count(*) AS n_lines FROM clean GROUP BY artist_id
)"""

CLEAN_ARTIST_LINES = f"WITH {_DELIVERY_CTE} SELECT * FROM clean"

LATEST_ARTIST_NAMES = f"WITH {_DELIVERY_CTE} SELECT * FROM delivery"

MERGED_CATALOG = f"""
WITH {_DELIVERY_CTE}
SELECT coalesce(a.artist_id, d.artist_id) AS artist_id, coalesce(d.artist_name, a.artist_name) AS artist_name,
       a.artist_name AS old_name,
       CASE WHEN a.artist_id IS NULL THEN 'inserted'
            WHEN d.artist_id IS NOT NULL AND d.artist_name IS DISTINCT FROM a.artist_name THEN 'updated'
            ELSE 'unchanged' END AS action
FROM artists a FULL JOIN delivery d ON a.artist_id = d.artist_id
"""

CATALOG_TABLE = "SELECT artist_id AS aid, artist_name AS name FROM artists"

RECOVERED_ARTIST_KEYS = """
WITH evidence AS (
    SELECT artist_name, artist_key, count(*) AS n, min(seq) AS first_seq FROM play_log
    WHERE artist_key <> '' AND artist_name <> '' GROUP BY ALL
), usual AS (
    SELECT artist_name, first(artist_key ORDER BY n DESC, first_seq) AS recovered_key, count(*) AS n_keys
    FROM evidence GROUP BY artist_name
)
SELECT seq, artist_name, recovered_key, coalesce(n_keys, 0) AS n_keys
FROM play_log LEFT JOIN usual USING (artist_name) WHERE coalesce(artist_key, '') = ''
"""

IDENTITY_GROUPS = """
WITH RECURSIVE spellings AS (
    SELECT DISTINCT artist_key, artist_name FROM play_log WHERE artist_key <> '' AND artist_name <> ''
), links AS (
    SELECT DISTINCT a.artist_key AS here, b.artist_key AS there FROM spellings a JOIN spellings b USING (artist_name)
), reached AS (
    SELECT artist_key, artist_key AS origin, min(seq) AS origin_seq FROM play_log WHERE artist_key <> '' GROUP BY 1
    UNION
    SELECT there, origin, origin_seq FROM reached JOIN links ON artist_key = here
)
SELECT artist_key, arg_min(origin, origin_seq) AS group_key, count(*) AS group_size FROM reached GROUP BY artist_key
"""
