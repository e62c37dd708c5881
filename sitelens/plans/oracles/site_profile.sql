WITH active AS (
  SELECT int_site_id, int_pi_id, event_source,
         rank() OVER (PARTITION BY int_site_id ORDER BY event_date DESC NULLS LAST) AS rk
  FROM site_history WHERE active_flag = 'Y'
)
SELECT DISTINCT a.int_site_id, a.int_pi_id,
       CASE WHEN c.first_name IS NULL THEN c.last_name ELSE c.last_name || ', ' || c.first_name END AS full_name,
       f.facility_name AS site_name
FROM active a
LEFT JOIN people c ON a.int_pi_id = c.person_id AND a.event_source = c.source
LEFT JOIN site_facilities f ON a.int_site_id = f.int_site_id AND f.primary_flag = 'Y' AND f.active_flag = 'Y'
WHERE a.rk = 1
