WITH xp(alt_str) AS (VALUES ('Wbs106'), ('Wbs72'), ('Wbs73'), ('Wbs74'), ('Wbs80'), ('Wbs81'), ('Wbs82'), ('Wbs107'), ('Wbs108'), ('Wbs84'), ('Wbs85'), ('Wbs86'), ('Wbs88'), ('Wbs92'), ('Wbs93'), ('Wbs109'), ('Wbs95'), ('Wbs709')),
vals(code) AS (VALUES ('V01'), ('V02'), ('V03'), ('V04'), ('V05'))
SELECT 'alt_structure' AS "column", alt_structure AS code, count(*) AS n FROM rating_history
WHERE alt_structure IS NULL OR alt_structure NOT IN (SELECT alt_str FROM xp) GROUP BY alt_structure
UNION ALL
SELECT 'new_value' AS "column", new_value AS code, count(*) AS n FROM rating_history
WHERE new_value IS NULL OR new_value NOT IN (SELECT code FROM vals) GROUP BY new_value
