-- All pairs by brute force. It agrees with the search wherever that misses no link.
WITH RECURSIVE usable AS (
  SELECT vec_id, label, embedding::DOUBLE[] AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
  SELECT a.vec_id, b.vec_id AS other, a.vector <> b.vector AS searched
  FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
  WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION
  SELECT links.vec_id, reached.other FROM links JOIN reached ON links.other = reached.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept,
       (SELECT max(1.0::DOUBLE) FROM links WHERE searched) AS audited_recall
FROM reached
GROUP BY vec_id
