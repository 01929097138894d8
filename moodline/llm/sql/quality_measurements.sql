-- DuckDB: the basic measurements of `quality_ledger`, and whether they fail the base policy.
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeated AS (
    SELECT row_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN repeated USING (row_id)
