WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded_lines
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_order AS is_echo,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM places
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, eight) > 1 AS has_twin FROM windows
),
covered AS (
    SELECT doc_id, is_echo,
           bool_or(has_twin) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM twins
),
repeats AS (
    SELECT doc_id, count(*) FILTER (repeated) AS repeated, count(*) FILTER (is_echo) AS echoes
    FROM covered GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, len(worded_lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^\p{Lu}]', '', 'g')) AS n_capitals,
           n_lines - len(list_distinct(worded_lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, coalesce(echoes, 0) AS n_echo_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 100 * n_echo_words <= 30 * n_words
           AND 10 * n_symbols <= n_words AND 2 * n_capitals <= word_chars
           AND 2 * n_letters >= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM counts
