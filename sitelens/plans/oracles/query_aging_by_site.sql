SELECT project_id, int_site_id, count(query_id) AS n,
       count(*) FILTER (WHERE query_id IS NOT NULL AND query_age > 30) AS old,
       count(*) FILTER (WHERE query_id IS NOT NULL AND query_age > 30) * 100.0 / nullif(count(query_id), 0) AS pct_old
FROM data_queries GROUP BY project_id, int_site_id
