WITH both_states AS (
    SELECT 'raw' AS row_state, * FROM layoffs
    UNION ALL
    SELECT 'standardised', company, location, industry, total_laid_off, percentage_laid_off,
           layoff_date::VARCHAR, stage, country, funds_raised_millions
    FROM $standardized_layoffs
)
SELECT * FROM both_states WHERE strip_accents(lower(company)) = 'velmoraq systems'
