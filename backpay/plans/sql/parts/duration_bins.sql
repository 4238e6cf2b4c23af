SELECT bin_no, lower_edge, upper_edge,
    lower_edge || if(is_last, '+', '-' || upper_edge) || ' days' AS label
FROM {{bins 0, 30, 60, 90, 180, 360, 720, 999999}}
