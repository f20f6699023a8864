SELECT job.*, person.employee_id IS NOT NULL AS has_demographics,
       person.first_name AS dem_first_name, person.last_name AS dem_last_name,
       age, gender, birth_date
FROM employee_salary AS job
LEFT JOIN employee_demographics AS person ON person.employee_id = job.employee_id
