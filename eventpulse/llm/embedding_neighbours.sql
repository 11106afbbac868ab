WITH vectors AS (
  SELECT vec_id, max([floor(64 * x::DOUBLE) FOR x IN embedding]) AS steps
  FROM embeddings
  WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
  GROUP BY vec_id
), scored AS (
  SELECT asked.vec_id AS query_id, offered.vec_id,
    coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.steps, offered.steps)]), 0) AS score
  FROM vectors asked JOIN vectors offered ON asked.vec_id <> offered.vec_id
  WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
  vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 20
