-- Each document's score by smoothed counts alone. A space, which no word holds, stands for the end.
-- The table `folds` says which doc_id is held_out.
WITH tokens AS (
    SELECT
        doc_id,
        held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
),
corpus AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    train_tokens,
    sum(log10((coalesce(n, 0) + 0.5::DOUBLE) / (train_tokens + 0.5::DOUBLE * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus
GROUP BY doc_id, held_out, train_tokens
