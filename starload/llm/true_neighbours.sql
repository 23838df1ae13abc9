WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
      AND len(list_filter(embedding, lambda value: value <> 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_cosine_similarity(query.vector, other.vector) AS score
    FROM usable AS query JOIN usable AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 5
