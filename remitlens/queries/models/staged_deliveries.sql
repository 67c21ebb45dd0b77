-- The staged claim rows, with their time of receipt and whether their diagnosis is allowed.
SELECT claim_id, patient_id, payer_id, payer_name, filing_limit_days, department_id, department_name,
       auth_required, cpt_code, cpt_desc, modifier_required, icd10_code, modifier, auth_number,
       service_date::DATE AS service_date, submission_date::DATE AS submission_date,
       coverage_end_date::DATE AS coverage_end_date,
       (submission_date::DATE - service_date::DATE)::BIGINT AS submission_lag_days,
       billed_amount, units, received_at, coalesce(list_contains(valid_dx, icd10_code), false) AS dx_pair_valid
FROM raw_claims NATURAL JOIN ref_payers NATURAL JOIN ref_departments NATURAL JOIN ref_procedures
