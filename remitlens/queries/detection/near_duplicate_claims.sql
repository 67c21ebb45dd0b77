-- uses: claims_upsert
SELECT claim.claim_id,
       first(earlier.claim_id ORDER BY earlier.service_date::DATE DESC, earlier.claim_id) AS earlier_claim_id,
       min(claim.service_date::DATE - earlier.service_date::DATE)::INTEGER AS days_apart,
       count(*) AS earlier_matches
FROM claims_upsert claim JOIN claims_upsert earlier USING (patient_id, payer_id, cpt_code, billed_amount)
WHERE claim.service_date::DATE - earlier.service_date::DATE BETWEEN 1 AND 3
GROUP BY ALL
