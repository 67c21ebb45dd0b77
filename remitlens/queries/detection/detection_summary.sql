-- uses: flagged_denials
SELECT count(*) AS flagged_claims, coalesce(sum(amount), 0)::DOUBLE AS flagged_dollars FROM flagged_denials
