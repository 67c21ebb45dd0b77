-- uses: staged_deliveries duplicate_candidates
SELECT *, list_filter([
           if(claim_id IN (SELECT claim_id FROM duplicate_candidates), 'duplicate_claim', NULL),
           if(service_date > coverage_end_date, 'coverage_termed', NULL),
           if(submission_lag_days > filing_limit_days, 'timely_filing', NULL),
           if(auth_required AND auth_number IS NULL, 'missing_auth', NULL),
           if(NOT dx_pair_valid, 'invalid_dx_pair', NULL),
           if(modifier_required AND modifier IS NULL, 'missing_modifier', NULL)
       ], lambda cause: cause IS NOT NULL) AS causes
FROM staged_deliveries
