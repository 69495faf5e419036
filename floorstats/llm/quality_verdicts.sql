-- Every document's counts, and the verdict of all rules without any short cut.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS phrase
    FROM placed
), repeated AS (
    SELECT doc_id, list_unique(flatten(list([place, place + 1, place + 2]))) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(covered, 0)::BIGINT AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND 2 * len(regexp_extract_all(whole, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= word_chars
           AND 2 * len(regexp_extract_all(whole, '\p{Lu}')) <= word_chars AS kept
FROM split LEFT JOIN repeated USING (doc_id)
