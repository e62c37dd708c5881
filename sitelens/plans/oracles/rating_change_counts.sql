WITH r AS (SELECT DISTINCT * FROM rating_history WHERE action_date IS NOT NULL)
SELECT structure_code, alt_structure, CAST(date_trunc('quarter', action_date) AS DATE) AS quarter,
       count(*) FILTER (WHERE new_value IS DISTINCT FROM old_value) AS changes,
       count(*) FILTER (WHERE new_value = 'V03') AS to_red
FROM r GROUP BY ALL
