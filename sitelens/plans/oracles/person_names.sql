SELECT person_id, source,
  CASE WHEN first_name IS NULL THEN last_name ELSE last_name || ', ' || first_name END AS formal_name,
  first_name || ' ' || last_name AS plain_name
FROM people
