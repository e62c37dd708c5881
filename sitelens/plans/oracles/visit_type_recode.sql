WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events)
SELECT event_type AS raw_type,
  CASE WHEN event_type = 'SIV' THEN 'SIV' WHEN event_type = 'SQV' THEN 'PSSV' WHEN event_type = 'SCV' THEN 'COV'
       WHEN event_type = 'SMC' THEN 'SMC' WHEN event_type = 'SMV' THEN 'IMV' END AS event_type_out,
  count(*) AS n
FROM site_events, p WHERE record_kind = 'visit' AND last_processed_date = p.b
GROUP BY event_type
