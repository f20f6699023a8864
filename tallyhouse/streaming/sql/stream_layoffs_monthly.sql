SELECT strftime(layoff_date, '%Y-%m') AS layoff_month, count(*) AS reports,
       sum(total_laid_off)::BIGINT AS total_laid_off
FROM $layoffs_clean
WHERE layoff_date IS NOT NULL
GROUP BY layoff_month
