-- The salaries of known employees, with a gender key that ignores case and accents.
SELECT employee_id, gender, salary, strip_accents(lower(gender)) AS gender_key
FROM employee_salary JOIN employee_demographics USING (employee_id)
