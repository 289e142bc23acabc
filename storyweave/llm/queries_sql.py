"""DuckDB reference implementations of the named queries, where expressible in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

DOCUMENT_SHARDS = """
WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents),
placed AS (
    SELECT doc_id, size, CAST(
        (2 * sum(size) OVER (ORDER BY doc_id ROWS UNBOUNDED PRECEDING) - size) * 24
        // (2 * sum(size) OVER ()) AS integer) AS shard
    FROM sized)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""

NEAR_COPIES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i:i + 3], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS i
          FROM worded WHERE len(words) > 0)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept,
       count(*) AS group_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_TERMS = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY doc_id, term),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS bigint) AS w
    FROM counts, corpus GROUP BY term, n_docs),
asked AS (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)),
scores AS (
    SELECT item_id, doc_id, CAST(sum(
        w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)))
    ) AS bigint) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term), corpus GROUP BY ALL)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS int) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# Omits the results of the calibrated rules.
DOCUMENT_COUNTS = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM parts),
runs AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY i)),
recurring AS (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM recurring) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n, list_transform(
        [1, 9, 17, 25], lambda i: CAST('0x' || substr(sha256('1:' || doc_id), i, 8) AS bigint)) AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(body, 1, low) AS opening, '<S>' || substr(body, high + 1) AS ending,
           '<M>' || substr(body, low + 1, high - low) AS middle
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN opening || ending || middle
                        WHEN 'spm' THEN ending || opening || middle ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""

CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations),
ordered AS (SELECT *, row_number() OVER (ORDER BY turn, role, text) AS n FROM turns),
gathered AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY n) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY n) AS masked,
           sum(24 + length(role) + length(text) + len(regexp_extract_all(text, '<\\*\|'))) AS chars
    FROM ordered GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(masked) AS loss_chars,
       sha256(masked) AS loss_sha256, CAST(chars AS bigint) AS formatted_chars
FROM gathered
"""
