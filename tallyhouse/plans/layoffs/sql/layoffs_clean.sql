WITH with_donor AS (
    SELECT *, min(nullif(industry, '')) OVER (PARTITION BY strip_accents(lower(company))) AS donor
    FROM $standardized_layoffs
)
SELECT company, location,
       coalesce(nullif(industry, ''), if(company IS NULL, NULL, donor)) AS industry,
       total_laid_off, percentage_laid_off, layoff_date, stage, country, funds_raised_millions
FROM with_donor
WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
