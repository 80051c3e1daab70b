"""Input table schemas. Every read uses an explicit schema instead of schema inference."""

SCHEMAS = {
    # Listening history export, one row per line. `seq` is the line order and is unique.
    "play_log": "seq long, user_key string, artist_key string, artist_name string, plays long",
    # Unparsed lines of raw text files. `seq` is the line order and is unique.
    "file_lines": "seq long, file_name string, line string",
    # Recommender training data. There is no primary key: every occurrence of a user-artist pair counts.
    "ratings": "user_id long, artist_id long, rating double",
    # Artist catalog. Ids are unique; names may repeat.
    "artists": "artist_id long, artist_name string",
    # Player events: a login ('start') or a like/dislike ('react'). Rows with the same `seq` are duplicates.
    "reactions": (
        "seq long, ts timestamp_ntz, logged_at timestamp_ntz, user_id long, kind string, artist_name string, "
        "liked boolean"
    ),
    # Uploaded full snapshots of a user's feedback log. `post_id` is the upload order and is unique.
    "feedback_posts": "post_id long, user_id long, file_name string, body string",
    # Requests for the `top_n` artists or for the scores of `artist_ids`. `request_id` is unique.
    "score_requests": "request_id long, user_id long, top_n int, artist_ids array<long>",
    # Top-N lists from the model nodes, as JSON. Rows with the same request and node are duplicates.
    "node_replies": "request_id long, node int, user_id long, body string",
    # Stored JSON responses from the music service. `reply_id` is the fetch order and is unique.
    "lookup_replies": "reply_id long, endpoint string, lookup_key string, body string",
    # Short texts about favourite songs, and long free-text documents.
    "keyword_lines": "line_id long, user_id long, artist_id long, line string",
    "documents": "doc_id long, text string",
    # Factors of the model being served. Ids are unique.
    "user_factors": "user_id long, features array<float>",
    "artist_factors": "artist_id long, features array<float>",
}

# Tables whose `body` column contains JSON.
JSON_TABLES = ("node_replies", "lookup_replies")
