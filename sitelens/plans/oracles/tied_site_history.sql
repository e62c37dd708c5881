WITH a AS (SELECT *, rank() OVER (PARTITION BY int_site_id ORDER BY event_date DESC NULLS LAST) AS rk
           FROM site_history WHERE active_flag = 'Y')
SELECT int_site_id, max(event_date) AS latest_date, count(DISTINCT int_pi_id) AS pis
FROM a WHERE rk = 1 GROUP BY int_site_id HAVING count(DISTINCT int_pi_id) >= 2
