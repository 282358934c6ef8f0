SELECT * EXCLUDE (branch_id, submitted_at), 'distributed_processing' AS lineage_step
FROM application_features
