WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events)
SELECT contract_id, project_code, record_type_name,
       CAST(date_diff('day', contract_initiation_date, p.t) AS INTEGER) AS age_days
FROM project_contracts, p WHERE execution_date IS NULL
