"""DuckDB reference SQL for the queries in `posts`."""

from storyweave.plans.common_sql import IS_ENGLISH_ORIGINAL, cleaned_posts

FILTER_KEYWORDS = """
    WITH lists AS (
        SELECT list_name, list(DISTINCT lower(keyword)) FILTER (keyword <> '') AS words
        FROM track_keywords GROUP BY list_name)
    SELECT list_name, post_id, received_at,
           coalesce(len(list_filter(words, lambda word: contains(lower(text), word))), 0)
               AS n_keywords
    FROM posts, lists WHERE words IS NULL OR n_keywords > 0"""

ORIGINAL_POSTS = (
    f"SELECT post_id, user_id, received_at, text FROM posts WHERE {IS_ENGLISH_ORIGINAL}"
)

RESOLVED_TEXTS = """
    SELECT post_id, received_at, coalesce(if(is_reposted, reposted.text, NULL), text, '') AS text
    FROM posts"""

SINGLE_LINE_TEXTS = r"""
    SELECT post_id, received_at, regexp_replace(text, '[\x00-\x1F]', '', 'g') AS text FROM posts"""

CLEAN_POSTS = (
    f"SELECT post_id, user_id, created_at, received_at, text FROM {cleaned_posts()}"
)
