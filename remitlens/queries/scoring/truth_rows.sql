-- uses: checked_denials
SELECT * FROM checked_denials JOIN claim_labels USING (claim_id) WHERE is_preventable
