SELECT min(gender) AS gender, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age,
       count(age) AS age_count, max(age)::DOUBLE AS avg_max_age,
       (avg(age) > 40) IS TRUE AS over_40
FROM employee_demographics
GROUP BY strip_accents(lower(gender))
