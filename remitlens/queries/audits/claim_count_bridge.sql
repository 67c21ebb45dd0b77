SELECT *, raw_rows - dropped_rows - unremitted_rows + extra_remit_rows AS mart_claims
FROM (
    SELECT service_month, count(*) AS raw_rows, count(*) FILTER (NOT is_staged) AS dropped_rows,
           count(*) FILTER (is_staged AND remits = 0) AS unremitted_rows,
           coalesce(sum(remits - 1) FILTER (is_staged AND remits > 0), 0)::BIGINT AS extra_remit_rows
    FROM (
        SELECT date_trunc('month', service_date)::DATE AS service_month,
               payer_name IS NOT NULL AND department_name IS NOT NULL AND cpt_desc IS NOT NULL AS is_staged,
               (SELECT count(*) FROM raw_remits WHERE raw_remits.claim_id = raw_claims.claim_id) AS remits
        FROM raw_claims NATURAL LEFT JOIN ref_payers NATURAL LEFT JOIN ref_departments NATURAL LEFT JOIN ref_procedures
    )
    GROUP BY ALL
)
