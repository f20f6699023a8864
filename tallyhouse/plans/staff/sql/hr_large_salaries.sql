SELECT employee_id, first_name, last_name, occupation, salary, dept_id
FROM employee_salary
WHERE salary >= 50000
