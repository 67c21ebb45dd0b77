-- uses: checked_denials
WITH counted AS (
    SELECT payer_id, department_id, cpt_code, icd10_code, carc_code,
           (5 - bit_count(grouping(payer_id, department_id, cpt_code, icd10_code, carc_code)))::INTEGER AS attributes,
           count(*) AS denials, coalesce(sum(amount), 0)::DOUBLE AS denied_dollars
    FROM checked_denials
    WHERE detected_cause IS NULL
    GROUP BY CUBE (payer_id, department_id, cpt_code, icd10_code, carc_code)
), shares AS (
    SELECT *, max(denials) OVER () AS total, denials / total AS share
    FROM counted
    WHERE attributes = list_count([payer_id, department_id, cpt_code, icd10_code, carc_code])
)
SELECT * EXCLUDE (total, share),
       share / (max(share) OVER (PARTITION BY payer_id) * max(share) OVER (PARTITION BY department_id)
                * max(share) OVER (PARTITION BY cpt_code) * max(share) OVER (PARTITION BY icd10_code)
                * max(share) OVER (PARTITION BY carc_code)) AS lift
FROM shares
QUALIFY attributes BETWEEN 1 AND 3 AND denials >= 3 AND denials * 200 >= total
