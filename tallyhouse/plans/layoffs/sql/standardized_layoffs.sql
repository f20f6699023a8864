-- Each report once, with tidy labels and a typed date; nothing is filled or dropped.
WITH merged AS (
    SELECT min(company) AS company, min(location) AS location, min(industry) AS industry,
           total_laid_off, min(percentage_laid_off) AS percentage_laid_off,
           min(layoff_date) AS layoff_date, min(stage) AS stage, min(country) AS country,
           funds_raised_millions, industry_key, country_key
    FROM $folded_layoffs
    GROUP BY company_key, location_key, industry_key, total_laid_off, percentage_key, date_key,
             stage_key, country_key, funds_raised_millions
)
SELECT trim(company, ' ') AS company,
       location,
       if(starts_with(industry_key, 'crypto'), 'Crypto', industry) AS industry,
       total_laid_off,
       percentage_laid_off,
       CASE WHEN regexp_full_match(layoff_date, '\d{1,2}/\d{1,2}/\d{4}')
                 AND NOT ends_with(layoff_date, '0000')
            THEN try_strptime(layoff_date, '%m/%d/%Y')::DATE END AS layoff_date,
       stage,
       if(starts_with(ltrim(country_key, ' '), 'united state'),
          trim(replace(country, '.', ''), ' '), country) AS country,
       funds_raised_millions
FROM merged
