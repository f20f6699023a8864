SELECT * FROM employee_demographics WHERE (age >= 60) IS NOT TRUE
