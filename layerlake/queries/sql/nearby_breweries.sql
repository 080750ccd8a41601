SELECT snapshot_date, id, longitude, latitude, count(DISTINCT other_id) AS neighbour_count, min(metres) AS nearest_m
FROM sites LEFT JOIN (FROM site_pairs WHERE metres <= 1000) USING (snapshot_date, id, longitude, latitude)
GROUP BY ALL
