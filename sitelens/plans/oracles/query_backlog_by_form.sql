SELECT project_id, form_name, lower(trim(query_status)) AS status, count(*) AS queries,
       count(*) FILTER (WHERE query_age > 30) AS over_30, max(query_age) AS max_age
FROM data_queries GROUP BY project_id, form_name, lower(trim(query_status))
