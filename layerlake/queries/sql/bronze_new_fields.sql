SELECT snapshot_date, feed_id, page, position, field_name, object ->> 'id' AS id, value ->> '$' AS field_value
FROM page_fields
WHERE NOT is_declared AND json_type(value) <> 'NULL'
