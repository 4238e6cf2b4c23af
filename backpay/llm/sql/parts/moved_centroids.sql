SELECT cluster, coalesce(mean, centroid) AS centroid
FROM $1 LEFT JOIN (
    SELECT cluster, list(total // n - (total % n < 0)::INTEGER ORDER BY place) AS mean
    FROM (
        SELECT cluster, place, sum(vector[place]) AS total, count(*) AS n
        FROM ({{nearest_centroids $1}}), range(1, 65) AS places(place) GROUP BY cluster, place
    ) GROUP BY cluster
) USING (cluster)
