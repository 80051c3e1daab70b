"""DuckDB reference queries for the `nodes` jobs that have exact results."""

from playrank.jobs.common_sql import NODE_ENTRIES

MERGED_LISTS = f"""
WITH {NODE_ENTRIES}
SELECT request_id, user_id,
       row_number() OVER (PARTITION BY request_id, user_id ORDER BY score DESC, artist_name, node, place)::INT AS rank,
       artist_name, score, n_ratings, node
FROM entries QUALIFY rank <= 21
"""

MERGED_DISTINCT_LISTS = f"""
WITH {NODE_ENTRIES}
SELECT request_id, user_id,
       row_number() OVER (PARTITION BY request_id, user_id ORDER BY max(score) DESC, artist_name)::INT AS rank,
       artist_name, max(score) AS score, first(node ORDER BY score DESC, node) AS node,
       count(DISTINCT node)::INT AS n_nodes
FROM entries GROUP BY request_id, user_id, artist_name QUALIFY rank <= 21
"""

NODE_AGREEMENT = f"""
WITH {NODE_ENTRIES},
lists AS (SELECT request_id, node, list(DISTINCT artist_name) AS names FROM entries GROUP BY request_id, node)
SELECT a.node AS node_a, b.node AS node_b, count(*) AS n_requests,
       sum(len(list_intersect(a.names, b.names)))::BIGINT AS n_shared,
       avg(len(list_intersect(a.names, b.names)) / len(list_distinct(a.names || b.names))) AS mean_overlap
FROM lists a JOIN lists b ON a.request_id = b.request_id AND a.node < b.node GROUP BY a.node, b.node
"""
