WITH u AS (
  SELECT planning_code, min(coalesce(inc_project_code, short_name)) AS project_code FROM plan_entities
  GROUP BY planning_code HAVING count(master_proj_id) = 0
)
SELECT u.planning_code, u.project_code, count(*) AS ratings
FROM u JOIN rating_history r ON r.structure_code = u.planning_code
GROUP BY u.planning_code, u.project_code
