WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION SELECT true, item_id, text FROM benchmark)
    )
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS n_documents, sum(tf) AS n_terms FROM terms WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, tf,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           75 + 25 * sum(tf) OVER (PARTITION BY id) * n_documents // n_terms AS norm
    FROM terms, corpus WHERE NOT is_item
), scores AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * weight * (1000000000 * held.tf // (1000 * held.tf + 12 * norm)))::BIGINT AS score
    FROM terms asked JOIN postings held USING (term) WHERE asked.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
