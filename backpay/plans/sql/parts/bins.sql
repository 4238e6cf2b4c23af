(SELECT i::INTEGER AS bin_no, edges[i] AS lower_edge, edges[i + 1] AS upper_edge,
    i + 1 = len(edges) AS is_last
FROM (SELECT edges, unnest(range(1, len(edges))) AS i FROM (SELECT [$1]::BIGINT[] AS edges)))
