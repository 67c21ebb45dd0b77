-- uses: flagged_denials
SELECT row_number() OVER (
           ORDER BY denied_amount DESC NULLS LAST, claim_id, detected_cause, payer_name, department_name,
                    carc_code NULLS LAST, service_date NULLS LAST
       )::INTEGER AS worklist_rank,
       claim_id, detected_cause, payer_name, department_name, carc_code, service_date, denied_amount
FROM flagged_denials
QUALIFY worklist_rank <= 100
