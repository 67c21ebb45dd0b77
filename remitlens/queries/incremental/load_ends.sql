-- The three loads, each with the moment before which its rows and those of earlier loads were received.
SELECT * FROM (
    VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2025-07-01'), (3, TIMESTAMP 'infinity')
) loads (load_number, load_end)
