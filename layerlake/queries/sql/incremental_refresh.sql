SELECT * FROM published_counts
