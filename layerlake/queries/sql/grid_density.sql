SELECT snapshot_date, cell_x, cell_y, count(DISTINCT id) AS brewery_count,
       first(brewery_type ORDER BY type_ids DESC, brewery_type) FILTER (brewery_type IS NOT NULL) AS top_type
FROM (
    SELECT *, floor(4 * longitude)::INT AS cell_x, floor(4 * latitude)::INT AS cell_y,
           count(DISTINCT id) OVER (PARTITION BY snapshot_date, cell_x, cell_y, brewery_type) AS type_ids
    FROM located_rows
)
GROUP BY ALL
