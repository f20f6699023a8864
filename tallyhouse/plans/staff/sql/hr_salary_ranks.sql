SELECT employee_id, gender, salary,
       row_number() OVER (PARTITION BY gender_key ORDER BY salary DESC NULLS LAST, employee_id)
           AS row_num,
       rank() OVER highest_first AS salary_rank,
       dense_rank() OVER highest_first AS dense_salary_rank
FROM $salaries_with_gender
WINDOW highest_first AS (PARTITION BY gender_key ORDER BY salary DESC NULLS LAST)
