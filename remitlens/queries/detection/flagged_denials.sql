-- uses: checked_denials
SELECT * FROM checked_denials WHERE detected_cause IS NOT NULL
