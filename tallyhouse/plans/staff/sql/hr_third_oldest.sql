SELECT *
FROM employee_demographics
QUALIFY row_number() OVER (ORDER BY age DESC NULLS LAST, employee_id) = 3
