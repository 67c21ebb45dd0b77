-- uses: flagged_denials
SELECT payer_id, payer_name, department_id,
       sum(amount) FILTER (detected_cause = 'duplicate_claim')::DOUBLE AS duplicate_claim,
       sum(amount) FILTER (detected_cause = 'coverage_termed')::DOUBLE AS coverage_termed,
       sum(amount) FILTER (detected_cause = 'timely_filing')::DOUBLE AS timely_filing,
       sum(amount) FILTER (detected_cause = 'missing_auth')::DOUBLE AS missing_auth,
       sum(amount) FILTER (detected_cause = 'invalid_dx_pair')::DOUBLE AS invalid_dx_pair,
       sum(amount) FILTER (detected_cause = 'missing_modifier')::DOUBLE AS missing_modifier,
       sum(amount)::DOUBLE AS total_dollars
FROM flagged_denials
GROUP BY payer_id, payer_name, ROLLUP (department_id)
