WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events)
SELECT DISTINCT e.hrow_id, e.project_id, e.int_site_id, e.data_source,
  CASE WHEN e.data_source = 'MC' THEN h.sponsor_ref_site_nbr
       WHEN e.data_source = 'IC' THEN coalesce(h.sponsor_ref_site_nbr, CAST(h.site_id AS VARCHAR)) END AS sponsor_ref_site_nbr
FROM site_events e JOIN site_history h ON h.project_code = e.project_id AND h.int_site_id = e.int_site_id, p
WHERE e.last_processed_date = p.b
