SELECT DISTINCT ON (change_id) * FROM opportunity_changes ORDER BY change_id
