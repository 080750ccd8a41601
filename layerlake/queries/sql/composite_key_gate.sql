SELECT count(*) AS row_count,
       count(DISTINCT [l_orderkey, l_linenumber]) AS distinct_keys,
       count(*) FILTER (l_orderkey IS NULL OR l_linenumber IS NULL) AS null_keys,
       count(DISTINCT [l_orderkey, l_linenumber]) FILTER (occurrences > 1) AS repeated_keys,
       CASE WHEN row_count > distinct_keys THEN 'non_unique' WHEN null_keys > 0 THEN 'null_key'
            ELSE 'pass' END AS verdict
FROM (SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS occurrences FROM lineitem)
