SELECT employee_id, gender, salary,
       (sum(salary) OVER (PARTITION BY gender_key ORDER BY employee_id))::BIGINT AS running_total
FROM $salaries_with_gender
