SELECT employee_id, gender, birth_date, salary
FROM employee_salary JOIN employee_demographics USING (employee_id)
WHERE salary > 50000 AND birth_date > DATE '1985-01-01'
