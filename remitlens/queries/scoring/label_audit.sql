-- uses: stg_claims claim_scrub
SELECT injected_error, count(*) AS label_count, count(*) FILTER (NOT is_staged) AS not_staged,
       count(*) FILTER (is_staged AND NOT was_denied) AS never_denied,
       count(*) FILTER (is_staged AND NOT has_evidence) AS no_evidence,
       count(*) FILTER (has_other_defect) AS other_defect
FROM (
    SELECT injected_error, claim_id IN (SELECT claim_id FROM stg_claims) AS is_staged,
           EXISTS (FROM raw_remits r WHERE r.claim_id = label.claim_id AND denial_flag) AS was_denied,
           EXISTS (FROM claim_scrub s WHERE s.claim_id = label.claim_id AND rule_name = injected_error) AS has_evidence,
           EXISTS (FROM claim_scrub s WHERE s.claim_id = label.claim_id AND rule_name IS DISTINCT FROM injected_error)
               AS has_other_defect
    FROM claim_labels label
    WHERE is_preventable
)
GROUP BY ALL
