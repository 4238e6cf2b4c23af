WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), seeds AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id))::INTEGER - 1 AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 16
), moved_once AS MATERIALIZED (
    {{moved_centroids seeds}}
), moved_twice AS MATERIALIZED (
    {{moved_centroids moved_once}}
), moved_thrice AS MATERIALIZED (
    {{moved_centroids moved_twice}}
)
SELECT vec_id, cluster, distance::BIGINT AS distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia, sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({{nearest_centroids moved_thrice}})
