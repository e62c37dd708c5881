SELECT hrow_id, last_processed_date, concat_ws('.', event_type, project_id, int_site_id, country_id) AS row_id
FROM site_events
