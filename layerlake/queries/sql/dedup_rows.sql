SELECT * FROM raw_distinct
