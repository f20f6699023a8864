SELECT company, location, industry, total_laid_off, percentage_laid_off, layoff_date, stage,
       country, funds_raised_millions,
       row_number() OVER (
           PARTITION BY company_key, location_key, industry_key, total_laid_off, percentage_key,
                        date_key, stage_key, country_key, funds_raised_millions
           ORDER BY company, location, industry, percentage_laid_off, layoff_date, stage, country
       ) AS copy_no
FROM $folded_layoffs
