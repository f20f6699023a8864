SELECT row_number() OVER (
           ORDER BY strip_accents(lower(gender)) NULLS FIRST, age DESC NULLS LAST, employee_id
       ) AS sort_position, *
FROM employee_demographics
