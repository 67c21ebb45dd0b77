-- uses: truth_rows flagged_denials
SELECT claim_id, injected_error, flagged_denials.detected_cause, is_preventable IS NOT NULL AS is_true,
       flagged_denials.detected_cause IS NOT NULL AS is_flagged, coalesce(truth_rows.denied_amount, 0) AS true_dollars
FROM truth_rows FULL JOIN flagged_denials USING (claim_id)
