-- uses: checked_denials causes
SELECT pair.cause AS detected_cause, also_holds, count(denial.claim_id) AS denials,
       coalesce(sum(amount), 0)::DOUBLE AS denied_dollars
FROM (SELECT cause, unnest(list(cause) OVER ()) AS also_holds FROM causes) pair
LEFT JOIN checked_denials denial
    ON denial.detected_cause = pair.cause
    AND if(pair.cause = also_holds, len(denial_causes) = 1, list_contains(denial_causes, also_holds))
GROUP BY pair.cause, also_holds
