WITH cal AS (SELECT CAST(g.d AS DATE) AS day, dayofweek(g.d) AS dow FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) g(d)),
v AS (
  SELECT project_code, int_site_id, int_site_visit_id, visit_monitoring_cra, visit_end_date,
         min(mvr_completion_date) AS completion
  FROM visit_facts WHERE visit_end_date IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT v.*, CASE WHEN completion IS NULL THEN NULL ELSE
    (SELECT count(*) FROM cal WHERE cal.day BETWEEN CAST(v.visit_end_date AS DATE) AND CAST(v.completion AS DATE) AND cal.dow NOT IN (0, 6)) END AS lag
  FROM v
)
SELECT l.visit_monitoring_cra, r.first_name || ' ' || r.last_name AS monitor_name,
  CAST(date_trunc('month', l.visit_end_date) AS DATE) AS month, count(*) AS visits,
  count(completion) AS completed, avg(lag) AS mean_lag
FROM l LEFT JOIN people r ON r.person_id = l.visit_monitoring_cra AND r.source = 'RES'
GROUP BY l.visit_monitoring_cra, r.first_name, r.last_name, CAST(date_trunc('month', l.visit_end_date) AS DATE)
