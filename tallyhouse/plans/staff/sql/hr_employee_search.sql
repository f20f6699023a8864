SELECT 'name_equals' AS search_name, *
FROM employee_demographics WHERE strip_accents(lower(first_name)) = 'lenuva'
UNION ALL
SELECT 'not_female', * FROM employee_demographics WHERE strip_accents(lower(gender)) <> 'female'
UNION ALL
SELECT 'younger_male', *
FROM employee_demographics
WHERE strip_accents(lower(gender)) = 'male' AND birth_date > DATE '1985-01-01'
UNION ALL
SELECT 'name_pattern', *
FROM employee_demographics
WHERE length(first_name) = 4 AND starts_with(strip_accents(lower(first_name)), 'a')
