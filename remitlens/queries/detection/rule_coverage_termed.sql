-- uses: denials_with_causes
SELECT * EXCLUDE (causes) FROM denials_with_causes WHERE list_contains(causes, 'coverage_termed')
