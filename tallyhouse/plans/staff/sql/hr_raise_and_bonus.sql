SELECT employee_id, occupation, department_name, salary,
       (salary * CASE sign(salary::BIGINT - 50000) WHEN -1 THEN 1.05 WHEN 1 THEN 1.07 END)
           ::DECIMAL(14, 2) AS new_salary,
       if(department_name = 'Finance', salary * 0.10, NULL)::DECIMAL(14, 2) AS bonus
FROM employee_salary JOIN $listed_departments USING (dept_id)
