-- Raw reports with keys that ignore case and accents.
SELECT *,
       strip_accents(lower(company)) AS company_key,
       strip_accents(lower(location)) AS location_key,
       strip_accents(lower(industry)) AS industry_key,
       strip_accents(lower(percentage_laid_off)) AS percentage_key,
       strip_accents(lower(layoff_date)) AS date_key,
       strip_accents(lower(stage)) AS stage_key,
       strip_accents(lower(country)) AS country_key
FROM layoffs
