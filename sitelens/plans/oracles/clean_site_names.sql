SELECT DISTINCT facility_name,
  CASE WHEN facility_name LIKE '(%' THEN facility_name ELSE regexp_replace(facility_name, '^[! /]+', '') END AS clean_name
FROM site_facilities WHERE facility_name IS NOT NULL
