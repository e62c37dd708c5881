SELECT hrow_id, last_processed_date, count(*) AS copies
FROM site_events GROUP BY hrow_id, record_kind, project_id, int_site_id, country_id, event_type, visit_id, event_date, data_source, last_processed_date HAVING count(*) > 1
