WITH reports AS (
    SELECT *, count(*) FILTER (industry IS NULL OR industry = '') OVER (
               PARTITION BY strip_accents(lower(company)), strip_accents(lower(location))
           ) AS missing_rows
    FROM $standardized_layoffs
    WHERE company IS NOT NULL AND location IS NOT NULL
)
SELECT min(company) AS company, min(location) AS location, min(industry) AS donor_industry,
       missing_rows, count(*) AS donor_rows, missing_rows * count(*) AS pair_count
FROM reports
WHERE industry IS NOT NULL AND missing_rows > 0
GROUP BY strip_accents(lower(company)), strip_accents(lower(location)),
         strip_accents(lower(industry)), missing_rows
