"""DuckDB reference SQL over `documents`, defining the expected output of the same-named queries."""

from tracklake.llm.stop_words import STOP_WORDS

_TEXTS = "SELECT doc_id, coalesce(text, '') AS text FROM documents"

EXACT_DUPLICATES = rf"""
    WITH digested AS (
        SELECT doc_id, length(text) AS size,
            sha256(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM ({_TEXTS})
    )
    SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size,
        row_number() OVER best_first = 1 AS kept, text_sha256
    FROM digested
    WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""

RULE_VERDICTS = rf"""
    WITH parts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id,
            regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(text, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
            len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols
        FROM ({_TEXTS})
    ), placed AS (
        SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
    ), phrases AS (
        SELECT *, word = lag(word) OVER ahead AS is_echo,
            if(count(*) OVER ahead = 5, string_agg(word, ' ') OVER ahead, NULL) AS phrase
        FROM placed
        WINDOW ahead AS (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        )
    ), repeats AS (
        SELECT *, count(phrase) OVER (PARTITION BY row_no, phrase) > 1 AS starts_repeat FROM phrases
    ), covered AS (
        SELECT *, bool_or(starts_repeat) OVER behind AS in_repeat FROM repeats
        WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING)
    ), word_counts AS (
        SELECT row_no, count(word) AS n_words,
            coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
            count(*) FILTER (in_repeat) AS n_repeat_words,
            count(*) FILTER (is_echo) AS n_echo_words,
            count(*) FILTER (lower(word) IN {STOP_WORDS}) AS n_stop_words
        FROM parts LEFT JOIN covered USING (row_no) GROUP BY row_no
    ), judged AS (
        SELECT doc_id, n_words, word_chars, n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
            n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
            len([line FOR line IN lines IF length(line) < 15]) AS n_short_lines,
            concat_ws(',',
                if(n_words < 10, 'n_words', NULL),
                if(word_chars / greatest(n_words, 1) BETWEEN 2 AND 15, NULL, 'mean_word_length'),
                if(5 * n_symbols > n_words, 'symbol_ratio', NULL),
                if(n_words >= 50 AND 100 * n_stop_words < 3 * n_words, 'stop_word_ratio', NULL),
                if(5 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
                if(5 * n_echo_words > 2 * n_words, 'echo_word_ratio', NULL),
                if(2 * n_dup_lines > len(lines), 'dup_line_ratio', NULL),
                if(n_words >= 50 AND 5 * n_short_lines > 4 * len(lines), 'short_line_ratio', NULL)
            ) AS failed_rules
        FROM parts JOIN word_counts USING (row_no)
    )
    SELECT * EXCLUDE (n_short_lines, failed_rules), failed_rules = '' AS kept, failed_rules
    FROM judged
"""
