WITH totals AS (
    SELECT layoff_year, company, total_laid_off
    FROM $layoffs_company_year_totals
    WHERE layoff_year IS NOT NULL
)
SELECT *, (dense_rank() OVER largest_first)::INT AS ranking
FROM totals
WINDOW largest_first AS (PARTITION BY layoff_year ORDER BY total_laid_off DESC NULLS LAST)
QUALIFY ranking <= 5
