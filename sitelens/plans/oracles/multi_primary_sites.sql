SELECT int_site_id, count(DISTINCT int_facility_id) AS links, count(DISTINCT facility_name) AS names
FROM site_facilities WHERE primary_flag = 'Y' AND active_flag = 'Y'
GROUP BY int_site_id HAVING count(DISTINCT int_facility_id) >= 2
