-- uses: claims_upsert
SELECT claim_id, payer_id, department_id, cpt_code, service_date::DATE AS service_date, billed_amount,
       is_preventable IS NOT NULL AS has_label, injected_error, coalesce(is_preventable, false) AS is_preventable
FROM claims_upsert LEFT JOIN claim_labels USING (claim_id)
