SELECT *
FROM (
    SELECT claim_id, received_at, payer_id, department_id, cpt_code, billed_amount,
           payer_name IS NULL AS unknown_payer, department_name IS NULL AS unknown_department,
           cpt_desc IS NULL AS unknown_procedure
    FROM raw_claims NATURAL LEFT JOIN ref_payers NATURAL LEFT JOIN ref_departments NATURAL LEFT JOIN ref_procedures
)
WHERE unknown_payer OR unknown_department OR unknown_procedure
