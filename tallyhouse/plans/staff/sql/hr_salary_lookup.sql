SELECT employee_id, salary FROM employee_salary WHERE employee_id = 1
