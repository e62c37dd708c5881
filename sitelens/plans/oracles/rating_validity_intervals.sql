WITH r AS (SELECT DISTINCT structure_code, alt_structure, new_value, action_date AS valid_from
           FROM rating_history WHERE action_date IS NOT NULL)
SELECT r.structure_code, r.alt_structure, r.new_value, r.valid_from,
       (SELECT min(h.action_date) FROM rating_history h
         WHERE h.structure_code = r.structure_code AND h.alt_structure = r.alt_structure AND h.action_date > r.valid_from) AS valid_to,
       (SELECT min(h.action_date) FROM rating_history h
         WHERE h.structure_code = r.structure_code AND h.alt_structure = r.alt_structure AND h.action_date > r.valid_from) IS NULL AS is_current
FROM r
