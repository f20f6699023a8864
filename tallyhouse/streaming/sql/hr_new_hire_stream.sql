-- Salary rows arrive in the order of their file.
SELECT *, false AS is_new FROM employee_demographics
UNION ALL
SELECT employee_id, first_name, last_name, NULL, NULL, NULL, true
FROM (SELECT *, row_number() OVER () AS arrival FROM employee_salary)
ANTI JOIN employee_demographics USING (employee_id)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY arrival) = 1
