SELECT * FROM cleaned_rows
SEMI JOIN (
    SELECT country, region FROM cleaned_rows WHERE country IS NOT NULL AND region IS NOT NULL
    GROUP BY 1, 2 ORDER BY count(*) DESC, country, region LIMIT 1
) USING (country, region)
