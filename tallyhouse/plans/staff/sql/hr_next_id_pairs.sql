WITH givers (giver_table, giver_id, giver_first_name, giver_last_name) AS (
    SELECT 'salary', employee_id, first_name, last_name FROM employee_salary
    UNION ALL
    SELECT 'demographics', employee_id, first_name, last_name FROM employee_demographics
)
SELECT givers.*, employee_id AS receiver_id, first_name AS receiver_first_name,
       last_name AS receiver_last_name
FROM givers JOIN employee_salary ON employee_id = giver_id::HUGEINT + 1
