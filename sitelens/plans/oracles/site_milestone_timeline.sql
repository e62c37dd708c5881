WITH p AS (SELECT max(last_processed_date) AS b FROM site_events),
m AS (
  SELECT project_id, int_site_id,
    min(CASE WHEN event_type = 'SITE_SELECTED' THEN CAST(event_date AS DATE) END) AS selected,
    min(CASE WHEN event_type = 'SITE_ACTIVATED' THEN CAST(event_date AS DATE) END) AS activated,
    min(CASE WHEN event_type = 'FIRST_SUBJECT_SCREENED' THEN CAST(event_date AS DATE) END) AS first_screened,
    min(CASE WHEN event_type = 'FIRST_SUBJECT_RANDOMIZED' THEN CAST(event_date AS DATE) END) AS first_randomized,
    min(CASE WHEN event_type = 'LAST_SUBJECT_RANDOMIZED' THEN CAST(event_date AS DATE) END) AS last_randomized,
    min(CASE WHEN event_type = 'SITE_CLOSED' THEN CAST(event_date AS DATE) END) AS closed
  FROM site_events, p
  WHERE last_processed_date = p.b AND record_kind = 'milestone' AND event_date IS NOT NULL
  GROUP BY project_id, int_site_id
)
SELECT *, CAST(date_diff('day', selected, activated) AS INTEGER) AS startup_days,
       CAST(date_diff('day', first_randomized, last_randomized) AS INTEGER) AS enrollment_days
FROM m
