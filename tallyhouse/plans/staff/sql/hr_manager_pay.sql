SELECT min(occupation) AS occupation, avg(salary) AS avg_salary
FROM employee_salary
WHERE contains(strip_accents(lower(occupation)), 'manager')
GROUP BY strip_accents(lower(occupation))
HAVING avg_salary > 70000
