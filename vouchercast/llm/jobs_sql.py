"""Brute-force DuckDB reference queries that compute the expected results of the exact corpus jobs for tests."""


def _tokenize_sql(pattern: str, text_expr: str = "text") -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}')"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_windows_sql(table: str, key: str, window_size: int) -> str:
    """Build a query returning each position in ``words`` and the window of up to ``window_size`` words starting there."""
    return f"""
    SELECT {key}, place,
        list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING) AS run
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {table})"""


_TERMS_SQL = _tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower_sql("text"))
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id, {_TERMS_SQL} AS words FROM benchmark),
wanted AS (
    SELECT coalesce(item_id, '') AS item_id, run
    FROM ({_word_windows_sql("items", "item_no", 10)}) JOIN items USING (item_no) WHERE len(run) = 10 OR place = 1
),
runs AS (
    SELECT doc_id, place, run[:unnest((SELECT list(DISTINCT len(run)) FROM wanted))] AS run
    FROM ({_word_windows_sql("texts", "doc_id", 10)})
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, place + unnest(range(len(run))) AS place FROM runs JOIN wanted USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

_NORMALIZED_LINE_SQL = f"array_to_string({_tokenize_sql(_NON_WHITESPACE_PATTERN, _ascii_lower_sql('line'))}, ' ')"

QUALITY_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, [source] AS host, count(*) OVER (PARTITION BY source) AS host_size, coalesce(text, '') AS text,
        {_tokenize_sql(_NON_WHITESPACE_PATTERN)} AS words
    FROM documents
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_id, place + unnest(range(5)) AS place FROM ({_word_windows_sql("texts", "doc_id", 5)})
        WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *, translate({_NORMALIZED_LINE_SQL}, '123456789', '000000000') AS normal, len({_tokenize_sql(_NON_WHITESPACE_PATTERN, "line")}) AS size
    FROM (
        SELECT doc_id, host, host_size, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM texts
    )
),
judged AS (
    SELECT *, size > 0 AND (spread > 20 OR spread >= 5 AND spread > 0.1::DOUBLE * host_size) AS common
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY host, normal) AS spread FROM lines)
),
cleaned AS (
    SELECT doc_id, count(*) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
        count(*) FILTER (common) AS n_common_lines, coalesce(sum(size) FILTER (NOT common), 0)::BIGINT AS n_clean_words,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), '') AS clean_text
    FROM judged GROUP BY doc_id
),
measured AS (
    SELECT * REPLACE (coalesce(n_repeat_words, 0) AS n_repeat_words), len(words) AS n_words,
        n_clean_words < 10 OR n_clean_words < 0.3::DOUBLE * len(words) AS depleted
    FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, NOT (base_failed OR depleted) AS kept,
    n_common_lines, n_clean_words, depleted, clean_text
FROM measured"""
