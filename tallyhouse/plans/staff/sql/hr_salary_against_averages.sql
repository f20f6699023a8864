SELECT job.employee_id, job.first_name, salary, gender,
       avg(salary) OVER () AS overall_avg,
       avg(if(person.employee_id IS NULL, NULL, salary)) OVER (
           PARTITION BY person.employee_id IS NULL, strip_accents(lower(gender))
       ) AS gender_avg
FROM employee_salary AS job
LEFT JOIN employee_demographics AS person ON person.employee_id = job.employee_id
