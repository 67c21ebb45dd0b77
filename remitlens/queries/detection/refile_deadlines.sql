-- uses: flagged_denials claim_status_merge staged_deliveries last_delivery
WITH paid AS (SELECT claim_id FROM claim_status_merge WHERE net_paid > 0)
SELECT * EXCLUDE (is_paid), (refile_by - (FROM last_delivery)::DATE)::BIGINT AS days_left
FROM (
    SELECT claim_id, detected_cause, payer_id, department_id, max(denied_amount) AS denied_amount,
           min(coalesce(remit_date + refile_limit_days::INTEGER, service_date + filing_limit_days::INTEGER)) AS refile_by,
           bool_or(EXISTS (
               FROM staged_deliveries bill JOIN paid USING (claim_id)
               WHERE bill.patient_id IS NOT DISTINCT FROM denial.patient_id
                   AND bill.service_date IS NOT DISTINCT FROM denial.service_date
                   AND bill.payer_id = denial.payer_id AND bill.cpt_code = denial.cpt_code
           )) AS is_paid
    FROM flagged_denials denial LEFT JOIN ref_refile_limits USING (payer_id)
    WHERE detected_cause IN ('missing_auth', 'invalid_dx_pair', 'missing_modifier')
    GROUP BY claim_id, detected_cause, payer_id, department_id
)
WHERE days_left >= 0 AND NOT is_paid
