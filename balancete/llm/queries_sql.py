"""DuckDB SQL reference implementations of the corpus queries, used to verify results in tests."""

QUALITY_LEDGER = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), repeated_windows AS (
        SELECT row_no, start
        FROM (
            SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
                unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)])
                    AS spelled
            FROM texts
        )
        QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1
    ), repeats AS (
        SELECT row_no, count(DISTINCT place) AS n
        FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated_windows)
        GROUP BY row_no
    ), measured AS (
        SELECT doc_id,
            len(words) AS n_words,
            length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            coalesce(repeats.n, 0) AS n_repeat_words,
            len(lines) AS n_lines,
            length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
            len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
            len([line FOR line IN lines
                IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')])
                AS n_bullet_lines,
            len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
                AS n_ellipsis_lines
        FROM texts LEFT JOIN repeats USING (row_no)
    ), ledger AS (
        SELECT *,
            (n_words < 10)::BIGINT
            + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
            + 4 * (n_symbols >= 3 AND 10 * n_symbols > n_words)::BIGINT
            + 8 * (n_dup_lines >= 3 AND 2 * n_dup_lines > n_lines)::BIGINT
            + 16 * (10 * n_letters < 6 * word_chars)::BIGINT
            + 32 * (2 * n_capitals > n_letters)::BIGINT
            + 64 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
            + 128 * (10 * n_bullet_lines > 9 * n_lines)::BIGINT
            + 256 * (10 * n_ellipsis_lines > 3 * n_lines)::BIGINT
            + 512 * (n_words < 50)::BIGINT AS failed_rules
        FROM measured
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        failed_rules % 4 > 0 AS base_failed, failed_rules % 128 = 0 AS kept,
        n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines, failed_rules
    FROM ledger
"""
