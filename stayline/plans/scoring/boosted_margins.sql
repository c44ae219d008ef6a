-- Every member row walked down each of its client's trees, node by node.
-- uses: checked_members
WITH RECURSIVE tree_nodes AS MATERIALIZED (
    SELECT *,
        list_position(['tenure_months', 'avg_monthly_visits', 'visits_last_30_days', 'visits_prev_30_days',
                       'contract_type', 'age', 'membership_fee', 'velocity'], feature) AS i
    FROM (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true) FROM boosted_trees
    )
), walk AS (
    SELECT row_id, features, tree_id, 0 AS place, NULL::DOUBLE AS reached
    FROM checked_members JOIN boosted_trees USING (client_id)
    UNION ALL
    SELECT row_id, if(leaf_value IS NULL, features, NULL), tree_id,
        if(if(features[i] IS NULL OR isnan(features[i]), missing_low, features[i] < threshold), low_child, high_child),
        leaf_value
    FROM walk JOIN tree_nodes USING (tree_id, place)
)
SELECT row_id, sum(reached) AS margin FROM walk GROUP BY row_id
