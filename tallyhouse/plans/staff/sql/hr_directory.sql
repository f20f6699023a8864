SELECT employee_id, person.first_name, person.last_name, age, occupation, salary, department_name
FROM employee_salary
JOIN employee_demographics AS person USING (employee_id)
JOIN $listed_departments USING (dept_id)
