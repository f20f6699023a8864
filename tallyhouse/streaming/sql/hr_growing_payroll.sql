-- All retirees go after the first delivery, so any later one brings them back.
WITH payroll AS (
    SELECT *,
           CASE WHEN dept_id = 1 THEN 1 WHEN dept_id BETWEEN 2 AND 6 THEN 2 ELSE 3 END AS delivery
    FROM employee_salary
),
staff AS (
    SELECT *, 0 AS added_in FROM employee_demographics WHERE age IS NULL OR age < 60
    UNION ALL
    SELECT payroll.employee_id, payroll.first_name, payroll.last_name, NULL, NULL, NULL, delivery
    FROM payroll LEFT JOIN employee_demographics AS known ON known.employee_id = payroll.employee_id
    WHERE known.employee_id IS NULL OR known.age >= 60 AND delivery > 1
    QUALIFY row_number() OVER (
        PARTITION BY payroll.employee_id ORDER BY delivery, payroll.first_name, payroll.last_name
    ) = 1
)
SELECT *, (SELECT count(*) FROM payroll WHERE payroll.employee_id = staff.employee_id) AS jobs
FROM staff
