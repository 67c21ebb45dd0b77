-- uses: visit_positions
SELECT * FROM visit_positions WHERE group_position >= 2
