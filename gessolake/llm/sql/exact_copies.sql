WITH digested AS (
  SELECT doc_id, count(*) AS n, sha256(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents GROUP BY ALL)
SELECT doc_id, max(doc_id) OVER equals AS keep_id, (sum(n) OVER equals)::BIGINT AS group_size,
  doc_id IS NOT DISTINCT FROM max(doc_id) OVER equals AS kept, text_sha256
FROM digested WINDOW equals AS (PARTITION BY text_sha256)
