WITH segments AS (
    SELECT first_name, last_name,
           CASE strip_accents(lower(gender))
               WHEN 'male' THEN 'old_man' WHEN 'female' THEN 'old_lady' END AS label
    FROM employee_demographics WHERE age > 40
    UNION ALL
    SELECT first_name, last_name, if(salary > 70000, 'Highly Paid Employees', NULL)
    FROM employee_salary
)
SELECT min(first_name) AS first_name, min(last_name) AS last_name, label
FROM segments
WHERE label IS NOT NULL
GROUP BY strip_accents(lower(first_name)), strip_accents(lower(last_name)), label
