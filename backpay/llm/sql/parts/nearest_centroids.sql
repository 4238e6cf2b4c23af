SELECT vec_id, vector, cluster, centroid,
    list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)]) AS distance
FROM vectors, $1 QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
