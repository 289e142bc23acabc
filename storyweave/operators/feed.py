"""Parse and validate the raw JSON messages of a post feed, in batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Post schema, excluding the id: (output column, JSON path, type). Any field may be null or absent.
POST_FIELDS = (
    ("text", "text", "STRING"),
    ("lang", "lang", "STRING"),
    ("is_repost", "is_repost", "BOOLEAN"),
    ("is_reposted", "is_reposted", "BOOLEAN"),
    ("reposted_text", "reposted.text", "STRING"),
)

# Fields used to classify a message, keyed by the JSON path of their parent object.
KNOWN_FIELDS = {
    "": ("post_id", "text", "lang", "is_repost", "is_reposted", "reposted", "delete"),
    ".reposted": ("text",),
    ".delete": ("post_id",),
}

_WRAPPED_PAYLOAD = """'{"value":' || payload || '}'"""
_IS_WELL_FORMED = f"""from_json({_WRAPPED_PAYLOAD}, 'absent int, error string', map(
    'columnNameOfCorruptRecord', 'error',
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false')) <=> named_struct('absent', NULL, 'error', NULL)"""


def _known_fields_sql(path: str = "") -> str:
    """Build SQL for the JSON at `path` in a well-formed payload, keeping only known fields."""
    # The wildcard makes get_json_object preserve the quotes around strings.
    raw_json = f"get_json_object('[' || payload || ']', '$[*]{path}')"
    fields = "".join(
        f""", '"{name}":' || {_known_fields_sql(f"{path}.{name}")}"""
        for name in KNOWN_FIELDS.get(path, ())
    )
    return f"""CASE left({raw_json}, 1) WHEN '{{' THEN '{{' || concat_ws(','{fields}) || '}}'
        WHEN '[' THEN '[]' ELSE coalesce({raw_json}, 'null') END"""


def _extract_value_sql(path: str, sql_type: str = "VARIANT") -> str:
    return f"try_variant_get(message, '$.value.{path}', '{sql_type}')"


def _json_type_sql(path: str) -> str:
    """Build SQL for the type at `path` without coercion, or VOID if the value is null or absent."""
    return f"coalesce(substring_index(schema_of_variant({_extract_value_sql(path)}), '<', 1), 'VOID')"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each `payload` and add its `kind`, `post_id` and post fields.

    The kinds are "blank" (a keep-alive line), "delete" (a deletion notice), "post", "other" (a
    service notice) and "bad" (not a single JSON object, or a post that violates the schema).
    Unknown fields are ignored. A duplicated known field takes its first non-null value.
    """
    # The parser stops after the first value and ignores trailing input. A payload is exactly one
    # value if it parses both as the only element of an array and as the value of a field.
    # The parser also rejects duplicate keys, so retry rejected payloads with only the known fields.
    message = rf"""CASE
        WHEN payload RLIKE r'^\s*\{{' AND json_array_length('[' || payload || ']') = 1
        THEN coalesce(
            try_parse_json({_WRAPPED_PAYLOAD}),
            if({_IS_WELL_FORMED}, try_parse_json('{{"value":' || {_known_fields_sql()} || '}}'), NULL))
        END"""
    matches_schema = " AND ".join(
        f"{_json_type_sql(path)} IN ('{json_type}', 'VOID')"
        for _, path, json_type in (*POST_FIELDS, (None, "reposted", "OBJECT"))
    )
    kind = f"""CASE
        WHEN trim(coalesce(payload, '')) = '' THEN 'blank'
        WHEN message IS NULL THEN 'bad'
        WHEN {_json_type_sql("delete.post_id")} = 'BIGINT' THEN 'delete'
        WHEN {_json_type_sql("post_id")} = 'VOID' AND {_json_type_sql("text")} = 'VOID' THEN 'other'
        WHEN {_json_type_sql("post_id")} = 'BIGINT' AND {matches_schema} THEN 'post'
        ELSE 'bad' END"""
    post_id = f"""CASE kind
        WHEN 'post' THEN {_extract_value_sql("post_id", "BIGINT")}
        WHEN 'delete' THEN {_extract_value_sql("delete.post_id", "BIGINT")} END"""
    fields = (
        f"if(kind = 'post', {_extract_value_sql(path, sql_type)}, NULL) AS {column}"
        for column, path, sql_type in POST_FIELDS
    )
    # explode() stops the optimizer from inlining the parsing into every downstream filter.
    return (
        feed.selectExpr("*", f"explode(array({message})) AS message")
        .selectExpr("*", f"explode(array({kind})) AS kind")
        .selectExpr(*feed.columns, "kind", f"{post_id} AS post_id", *fields)
    )


def extract_posts(messages: DataFrame) -> DataFrame:
    """Select the posts from parsed `messages`, in the schema that the post operators expect."""
    return messages.filter("kind = 'post'").selectExpr(
        "* EXCEPT (kind, payload, reposted_text)",
        "named_struct('text', reposted_text) AS reposted",
    )
