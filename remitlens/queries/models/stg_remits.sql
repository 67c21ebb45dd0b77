SELECT remit_id, claim_id, payer_id, remit_date::DATE AS remit_date, carc_code, carc_desc, denial_flag,
       paid_amount, billed_amount, adjustment_amount
FROM raw_remits NATURAL LEFT JOIN ref_carc
