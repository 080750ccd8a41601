SELECT snapshot_date, column_name, sum(copies)::BIGINT AS row_count,
       sum(if(value IS NULL, copies, 0))::BIGINT AS null_count,
       null_count / row_count AS null_share,
       sum(if(regexp_full_match(value, ' *'), copies, 0))::BIGINT AS blank_count
FROM raw_values
GROUP BY 1, 2
