WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text), 'C', ''),
                  if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), orders AS (
    SELECT a.name || b.name || c.name || d.name || e.name AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.name, b.name, c.name, d.name, e.name])) = 5
), walks AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([k FOR k IN range(1, 6) IF contains(failed, filter_order[k])]), 6) AS fall
    FROM (SELECT *, count(*) AS n FROM failures GROUP BY ALL), orders, range(1, 6) steps(step)
), counts AS (
    SELECT part, filter_order, step::INTEGER AS step, letter,
           sum(if(fall > step, n, 0))::BIGINT AS kept,
           sum(if(fall = step, n, 0))::BIGINT AS removed,
           sum(if(fall < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(fall = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(fall = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM walks GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
