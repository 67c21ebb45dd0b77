-- uses: checked_denials
SELECT claim_id, remit_date, carc_code, denied_amount,
       list_contains(denial_causes, 'duplicate_claim') AS duplicate_claim,
       list_contains(denial_causes, 'coverage_termed') AS coverage_termed,
       list_contains(denial_causes, 'timely_filing') AS timely_filing,
       list_contains(denial_causes, 'missing_auth') AS missing_auth,
       list_contains(denial_causes, 'invalid_dx_pair') AS invalid_dx_pair,
       list_contains(denial_causes, 'missing_modifier') AS missing_modifier,
       len(denial_causes)::INTEGER AS rules_hit
FROM checked_denials
