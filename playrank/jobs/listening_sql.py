"""DuckDB reference queries for the `listening` jobs that have exact results."""

from playrank.jobs.common_sql import KEYED_LOG, RUN_HEADS

LISTENER_AUDIT = f"""
WITH {KEYED_LOG}, {RUN_HEADS}
SELECT user_key, count(*) AS n_rows, n_runs, count(*) FILTER (artist_key = '') AS n_no_artist,
       count(nullif(artist_key, '')) - count(DISTINCT nullif(artist_key, '')) AS n_repeated,
       count(*) FILTER (plays IS NULL OR plays <= 0) AS n_bad_plays, max(plays) AS max_plays, head_plays,
       coalesce(max(plays) = head_plays AND head_plays > 0, false) AS baseline_ok
FROM keyed JOIN runs USING (user_key) GROUP BY user_key, n_runs, head_plays
"""

EMAIL_HISTORIES = """
SELECT user_key, count(seq) AS n_rows, count(DISTINCT nullif(artist_key, '')) AS n_artists, max(plays) AS max_plays,
       first(artist_name ORDER BY plays DESC, seq) FILTER (plays IS NOT NULL) AS top_artist_name
FROM (SELECT DISTINCT sha1(line) AS user_key FROM file_lines WHERE file_name = 'emails.txt' AND line <> '')
LEFT JOIN play_log USING (user_key) GROUP BY user_key
"""
