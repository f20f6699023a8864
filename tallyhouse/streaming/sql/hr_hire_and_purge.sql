SELECT * FROM employee_demographics WHERE age IS NULL OR age < 60
UNION ALL
SELECT employee_id, first_name, last_name, NULL, NULL, NULL
FROM employee_salary ANTI JOIN employee_demographics USING (employee_id)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY first_name, last_name) = 1
