WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events),
last AS (SELECT hrow_id, max(last_processed_date) AS last_load FROM site_events GROUP BY hrow_id
         HAVING count(*) FILTER (WHERE last_processed_date = (SELECT b FROM p)) = 0)
SELECT l.hrow_id, l.last_load, any_value(e.project_id) AS project_id, any_value(e.record_kind) AS record_kind
FROM last l JOIN site_events e ON e.hrow_id = l.hrow_id AND e.last_processed_date = l.last_load
GROUP BY l.hrow_id, l.last_load
