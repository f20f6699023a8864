WITH clean AS $layoffs_clean,
labels AS (
    SELECT 'industry' AS grouped_by, industry AS spelling, total_laid_off FROM clean
    UNION ALL
    SELECT 'country', country, total_laid_off FROM clean
),
totals AS (
    SELECT grouped_by, min(spelling) AS label, sum(total_laid_off)::BIGINT AS total_laid_off
    FROM labels
    GROUP BY grouped_by, strip_accents(lower(spelling))
)
SELECT *, rank() OVER (PARTITION BY grouped_by ORDER BY total_laid_off DESC NULLS LAST) AS ranking
FROM totals
