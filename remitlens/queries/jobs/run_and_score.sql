-- uses: detection_summary leakage_patterns scorecard
SELECT (SELECT flagged_claims FROM detection_summary) AS flagged_claims,
       (SELECT flagged_dollars FROM detection_summary) AS flagged_dollars,
       (SELECT count(*) FROM leakage_patterns) AS reported_patterns, *
FROM scorecard
