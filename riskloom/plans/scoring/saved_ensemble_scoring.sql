WITH RECURSIVE field_values AS (
    SELECT application_id, field, value FROM number_values
    UNION ALL BY NAME
    SELECT application_id, field, category FROM category_values),
walks AS (
    SELECT application_id,
        unnest((SELECT list(node_id) FROM model_nodes WHERE node_no = 1)) AS node_id
    FROM applications
    UNION ALL
    SELECT walks.application_id, child.node_id
    FROM walks
    JOIN model_nodes AS node USING (node_id)
    JOIN field_values AS v ON v.application_id = walks.application_id AND v.field = node.feature
    JOIN model_nodes AS child ON child.model = node.model AND child.tree_no = node.tree_no
        AND child.node_no = 2 * node.node_no::BIGINT + if(
            CASE WHEN v.value IS NOT NULL THEN v.value <= node.threshold
                WHEN v.category IS NOT NULL THEN list_contains(node.left_categories, v.category)
                ELSE node.missing_left END, 0, 1)),
trees AS (
    SELECT application_id, model, tree_no, arg_max(node_value, node_no) AS tree_value
    FROM walks
    JOIN model_nodes USING (node_id)
    GROUP BY ALL)
SELECT application_id,
    avg(tree_value) FILTER (model = 'random_forest') AS forest_probability,
    1 / (1 + exp(-2 * sum(tree_value) FILTER (model = 'gbt_classifier'))) AS boosted_probability
FROM applications
LEFT JOIN trees USING (application_id)
GROUP BY application_id
