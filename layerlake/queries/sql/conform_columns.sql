SELECT * EXCLUDE (copies, copy) FROM (SELECT *, unnest(range(copies)) AS copy FROM raw_cleaned)
