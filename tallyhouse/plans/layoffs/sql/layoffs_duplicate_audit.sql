SELECT min(company) AS company, min(industry) AS industry, total_laid_off,
       min(percentage_laid_off) AS percentage_laid_off, min(layoff_date) AS layoff_date,
       count(*) AS row_count,
       count(*) - count(DISTINCT (location_key, stage_key, country_key, funds_raised_millions))
           AS full_duplicates
FROM $folded_layoffs
GROUP BY company_key, industry_key, total_laid_off, percentage_key, date_key
HAVING count(*) > 1
