WITH known (key_name, known_value) AS (
    SELECT 'payer_id', payer_id FROM ref_payers
    UNION ALL SELECT 'department_id', department_id FROM ref_departments
    UNION ALL SELECT 'cpt_code', cpt_code FROM ref_procedures
), written AS (
    SELECT key_name, written_value, count(*) AS claim_rows,
           coalesce(sum(billed_amount::DECIMAL(18, 2)), 0)::DOUBLE AS billed_dollars
    FROM (
        SELECT unnest(['payer_id', 'department_id', 'cpt_code']) AS key_name,
               unnest([payer_id, department_id, cpt_code]) AS written_value, billed_amount
        FROM raw_claims
    )
    GROUP BY ALL
)
SELECT written.key_name, written_value, if(count(known_value) = 1, min(known_value), NULL) AS suggested_key,
       claim_rows, billed_dollars
FROM written
LEFT JOIN known
    ON known.key_name = written.key_name
    AND ltrim(upper(trim(known_value, ' ')), '0') = ltrim(upper(trim(written_value, ' ')), '0')
GROUP BY ALL
HAVING count(*) FILTER (known_value = written_value) = 0
