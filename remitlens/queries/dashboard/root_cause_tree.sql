-- uses: flagged_denials
WITH nodes AS (
    SELECT detected_cause, payer_id, department_id, count(*) AS preventable_claims,
           sum(amount)::DOUBLE AS preventable_dollars,
           (3 - bit_count(grouping(detected_cause, payer_id, department_id)))::INTEGER AS tree_depth
    FROM flagged_denials
    GROUP BY ROLLUP (detected_cause, payer_id, department_id)
)
SELECT node.tree_depth, node.* EXCLUDE (tree_depth),
       node.preventable_dollars / nullif(parent.preventable_dollars, 0) AS share_of_parent
FROM nodes node
LEFT JOIN nodes parent
    ON parent.tree_depth = node.tree_depth - 1
    AND coalesce(parent.detected_cause = node.detected_cause, true)
    AND coalesce(parent.payer_id = node.payer_id, true)
