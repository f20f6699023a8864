SELECT min(gender) AS gender, avg(salary) AS avg_salary, max(salary) AS max_salary,
       min(salary) AS min_salary, count(salary) AS salary_count
FROM $salaries_with_gender
GROUP BY gender_key
