-- uses: flagged_denials duplicate_candidates
SELECT claim_id, carc_code, denied_amount, detected_cause,
       CASE detected_cause
           WHEN 'duplicate_claim'
               THEN 'The visit had already been billed to this payer, by our records or by the payer''s reason code 18.'
           WHEN 'coverage_termed' THEN 'The patient''s insurance had ended before the day of care.'
           WHEN 'timely_filing' THEN 'The claim was sent more days after the care than this payer allows.'
           WHEN 'missing_auth' THEN 'Care in this department needs the payer''s approval, and the claim cites none.'
           WHEN 'invalid_dx_pair' THEN 'The claim gives no diagnosis that is allowed for its procedure.'
           WHEN 'missing_modifier' THEN 'This procedure code must be qualified by a modifier, and the claim has none.'
       END AS explanation,
       original_claim_id,
       CASE detected_cause
           WHEN 'coverage_termed' THEN service_date - coverage_end_date
           WHEN 'timely_filing' THEN submission_lag_days - filing_limit_days
       END::BIGINT AS days_over
FROM flagged_denials
LEFT JOIN (SELECT claim_id, min(original_claim_id) AS original_claim_id FROM duplicate_candidates GROUP BY ALL)
    USING (claim_id)
