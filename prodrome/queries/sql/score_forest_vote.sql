-- uses: patient_features
WITH RECURSIVE visited AS (
    SELECT patient_id, n.* FROM (SELECT DISTINCT patient_id FROM patient_features), forest_nodes n WHERE node_no = 1
    UNION ALL
    SELECT v.patient_id, n.*
    FROM visited v
    LEFT JOIN patient_features f USING (patient_id, event_source, feature)
    JOIN forest_nodes n
        ON n.tree_id = v.tree_id AND n.node_no = 2 * v.node_no + if(coalesce(f.feature_value, 0) <= v.threshold, 0, 1)
    WHERE v.vote IS NULL AND v.event_source IS NOT NULL AND v.feature IS NOT NULL AND NOT isnan(v.threshold)
)
SELECT *, (votes > trees / 2)::int AS prediction
FROM (
    SELECT
        patient_id,
        (count(*) FILTER (vote = 1))::int AS votes,
        (SELECT count(DISTINCT tree_id)::int FROM forest_nodes) AS trees
    FROM (SELECT DISTINCT patient_id FROM patient_features) LEFT JOIN visited USING (patient_id)
    GROUP BY patient_id
)
