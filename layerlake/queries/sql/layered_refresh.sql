SELECT * FROM extracted_counts
