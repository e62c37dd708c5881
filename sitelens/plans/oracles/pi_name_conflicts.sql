SELECT DISTINCT m.person_id,
  CASE WHEN m.first_name IS NULL THEN m.last_name ELSE m.last_name || ', ' || m.first_name END AS mc_name,
  CASE WHEN i.first_name IS NULL THEN i.last_name ELSE i.last_name || ', ' || i.first_name END AS ic_name
FROM people m JOIN people i ON m.person_id = i.person_id AND m.source = 'MC' AND i.source = 'IC'
WHERE m.first_name IS DISTINCT FROM i.first_name OR m.last_name IS DISTINCT FROM i.last_name
