WITH names AS (
    SELECT min(gender) AS gender, min(first_name) AS first_name, count(*) AS employees
    FROM employee_demographics
    GROUP BY strip_accents(lower(gender)), strip_accents(lower(first_name))
)
SELECT *, strlen(first_name)::INT AS name_bytes FROM names
