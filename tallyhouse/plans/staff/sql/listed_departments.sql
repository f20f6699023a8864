SELECT *
FROM (VALUES (1, 'Grounds'), (2, 'Transit'), (3, 'Permits'), (4, 'Clinics'), (5, 'Archives'),
             (6, 'Finance')) AS departments (dept_id, department_name)
