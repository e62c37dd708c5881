WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events),
cur AS (SELECT e.* FROM site_events e, p WHERE e.last_processed_date = p.b),
r AS (
  SELECT hrow_id, project_id, int_site_id, record_kind,
    CASE WHEN NOT EXISTS (SELECT 1 FROM site_history h WHERE h.project_code = cur.project_id AND h.int_site_id = cur.int_site_id)
           THEN 'no_history'
         WHEN record_kind = 'visit' AND (data_source IS NULL OR data_source NOT IN ('MC', 'IC')) THEN 'bad_source' END AS reason
  FROM cur
)
SELECT hrow_id, project_id, int_site_id, record_kind, max(reason) AS reason
FROM r WHERE reason IS NOT NULL GROUP BY hrow_id, project_id, int_site_id, record_kind
