-- uses: unique_remits
SELECT claim_id, count(*) OVER claim AS remits, count(*) FILTER (denial_flag) OVER claim AS denials,
       coalesce(sum(paid_amount::DECIMAL(18, 2)) OVER claim, 0)::DOUBLE AS net_paid,
       remit_id AS last_remit_id, remit_date::DATE AS last_remit_date, carc_code AS last_carc_code,
       CASE denial_flag WHEN true THEN 'denied' WHEN false THEN 'accepted' ELSE 'unknown' END AS claim_status
FROM unique_remits
WHERE claim_id IS NOT NULL
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY remit_date::DATE DESC NULLS LAST, remit_id DESC) = 1
