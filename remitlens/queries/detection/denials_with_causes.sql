-- uses: checked_denials
SELECT claim_id, patient_id, payer_id, payer_name, department_id, department_name, cpt_code, icd10_code,
       carc_code, carc_desc, service_date, submission_date, denied_amount, denial_causes AS causes
FROM checked_denials
