SELECT * FROM feed_lines WHERE doc IS NOT NULL
