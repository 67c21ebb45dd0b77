SELECT * FROM claim_labels
