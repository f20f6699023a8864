SELECT employee_id,
       10 * age::BIGINT + 100 AS age_score,
       CASE WHEN age > 50 THEN 'death' WHEN age > 30 THEN 'old' WHEN age <= 30 THEN 'Young' END
           AS age_bracket,
       strlen(first_name)::INT AS name_bytes,
       upper(first_name) AS name_upper,
       lower(first_name) AS name_lower,
       ltrim(first_name, ' ') AS name_unpadded,
       first_name[2:4] AS name_slice,
       translate(first_name, 'e', 'a') AS name_replaced,
       strftime(birth_date, '%m') AS birth_month,
       first_name || ' ' || last_name || 'and the birth date is' || birth_date AS description
FROM employee_demographics
