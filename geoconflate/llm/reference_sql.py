"""Brute-force DuckDB SQL reference implementations of the corpus jobs, used by the tests to validate job output."""

RENDER_MAXIMAL_CONVERSATIONS_SQL = """
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role NULLS FIRST, md5(text) NULLS FIRST) position
    FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations WHERE conv_id IS NOT NULL)
), logged AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(to_json([role, text]), '' ORDER BY position) AS history
    FROM turns GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies FROM logged
    WHERE NOT EXISTS (
        FROM logged AS longer WHERE longer.n_turns > logged.n_turns AND starts_with(longer.history, logged.history))
    GROUP BY history, n_turns
), written AS (
    SELECT *, (position - 1) // 1000 AS part,
           regexp_replace(coalesce(text, ''), '<([|]im_(start|end)[|]>)', '<' || chr(8203) || '\\1', 'g')
               || '<|im_end|>' AS said,
           '<|im_start|>' || coalesce(role, 'unknown') || chr(10) || said || chr(10) AS line
    FROM turns JOIN maximal USING (conv_id)
), placed AS (
    SELECT *, (sum(length(line)) OVER (PARTITION BY conv_id, part ORDER BY position) - 1)::BIGINT AS stop FROM written
)
SELECT conv_id, part, n_turns, n_copies, string_agg(line, '' ORDER BY position) AS text,
       coalesce(list({'start': stop - length(said), 'end': stop} ORDER BY position) FILTER (role = 'assistant'), [])
           AS trained_spans
FROM placed GROUP BY conv_id, part, n_turns, n_copies
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
