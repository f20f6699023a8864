SELECT *
FROM employee_demographics
SEMI JOIN (SELECT * FROM employee_salary WHERE dept_id = 1) USING (employee_id)
