WITH months AS (
    SELECT strftime(layoff_date, '%Y-%m') AS layoff_month,
           sum(total_laid_off)::BIGINT AS total_laid_off
    FROM $layoffs_clean
    WHERE layoff_date IS NOT NULL
    GROUP BY layoff_month
)
SELECT *, (sum(total_laid_off) OVER (ORDER BY layoff_month))::BIGINT AS running_total FROM months
