-- The six causes, each with the reason code that names it.
SELECT * FROM (
    VALUES ('duplicate_claim', '18'), ('coverage_termed', '27'), ('timely_filing', '29'),
           ('missing_auth', '197'), ('invalid_dx_pair', '11'), ('missing_modifier', '4')
) named (cause, primary_code)
