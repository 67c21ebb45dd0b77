-- uses: top_patterns
SELECT * FROM top_patterns
