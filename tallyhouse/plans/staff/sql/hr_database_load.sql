WITH outcomes AS (
    SELECT 'employee_demographics' AS table_name, employee_id AS id,
           CASE WHEN length(first_name) > 50 THEN 'first_name'
                WHEN length(last_name) > 50 THEN 'last_name'
                WHEN length(gender) > 10 THEN 'gender'
                ELSE 'loaded' END AS outcome
    FROM employee_demographics
    UNION ALL
    SELECT 'employee_salary', employee_id,
           CASE WHEN length(first_name) > 50 THEN 'first_name'
                WHEN length(last_name) > 50 THEN 'last_name'
                WHEN length(occupation) > 50 THEN 'occupation'
                ELSE 'loaded' END
    FROM employee_salary
    UNION ALL
    SELECT 'departments', dept_id, 'loaded' FROM $listed_departments
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM outcomes
GROUP BY ALL
