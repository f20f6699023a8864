WITH totals AS (
    SELECT min(company) AS company, year(layoff_date)::INT AS layoff_year,
           sum(total_laid_off)::BIGINT AS total_laid_off
    FROM $layoffs_clean
    GROUP BY strip_accents(lower(company)), layoff_year
)
SELECT *, rank() OVER (ORDER BY total_laid_off DESC NULLS LAST) AS ranking FROM totals
