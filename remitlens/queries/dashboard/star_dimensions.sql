-- uses: fct_denials causes
SELECT 'payer' AS dimension, payer_id AS member_id, payer_name AS member_name FROM fct_denials
UNION SELECT 'department', department_id, department_name FROM fct_denials
UNION SELECT 'cause', cause, cause FROM causes
