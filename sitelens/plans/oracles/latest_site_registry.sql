SELECT project_code, int_site_id, site_id, sponsor_ref_site_nbr, int_pi_id, event_date, event_source, active_flag
FROM (
  SELECT *, rank() OVER (PARTITION BY int_site_id ORDER BY event_date DESC NULLS LAST) AS rk
  FROM site_history
) WHERE rk = 1
