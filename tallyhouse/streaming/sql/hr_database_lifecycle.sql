WITH loaded AS (
    SELECT * FROM employee_demographics
    WHERE (length(first_name) > 50 OR length(last_name) > 50 OR length(gender) > 10) IS NOT TRUE
),
payroll AS (
    SELECT employee_id, count(*) AS jobs, min({'first': first_name, 'last': last_name}) AS name
    FROM employee_salary
    WHERE (length(first_name) > 50 OR length(last_name) > 50 OR length(occupation) > 50) IS NOT TRUE
    GROUP BY employee_id
),
staff AS (
    SELECT *, false AS is_new FROM loaded
    UNION ALL
    SELECT employee_id, name.first, name.last, NULL, NULL, NULL, true
    FROM payroll ANTI JOIN loaded USING (employee_id)
)
SELECT staff.*, coalesce(jobs, 0) AS jobs
FROM staff LEFT JOIN payroll USING (employee_id)
WHERE age IS NULL OR age < 60
