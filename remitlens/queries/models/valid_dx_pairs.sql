SELECT DISTINCT *
FROM (SELECT cpt_code, unnest(valid_dx) AS icd10_code FROM ref_procedures)
WHERE icd10_code IS NOT NULL
