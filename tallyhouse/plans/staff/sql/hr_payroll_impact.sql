SELECT department_name, count(*) AS jobs,
       coalesce(sum(salary), 0)::BIGINT AS payroll,
       coalesce(sum(new_salary - salary), 0)::DECIMAL(24, 2) AS raise_cost,
       coalesce(sum(bonus), 0)::DECIMAL(24, 2) AS bonus_cost,
       (payroll + raise_cost + bonus_cost)::DECIMAL(24, 2) AS new_payroll
FROM $hr_raise_and_bonus
GROUP BY department_name
