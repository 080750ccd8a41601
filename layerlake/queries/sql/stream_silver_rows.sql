SELECT * EXCLUDE (copies) FROM raw_cleaned WHERE id IS NOT NULL
