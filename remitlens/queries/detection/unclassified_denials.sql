-- uses: denials_with_causes
SELECT * EXCLUDE (causes) FROM denials_with_causes WHERE len(causes) = 0
