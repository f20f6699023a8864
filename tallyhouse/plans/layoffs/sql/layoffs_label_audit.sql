WITH labels AS (
    SELECT 'industry' AS column_name, industry AS spelling FROM layoffs
    UNION ALL
    SELECT 'country', country FROM layoffs
)
SELECT column_name, min(spelling) AS label, strlen(min(spelling))::INT AS byte_length,
       count(*) AS row_count
FROM labels
GROUP BY column_name, strip_accents(lower(spelling))
