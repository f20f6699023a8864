-- Clean reports with the share laid off as a number, where the text is one.
SELECT *,
       CASE WHEN regexp_full_match(percentage_laid_off, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(percentage_laid_off AS DOUBLE))
            THEN try_cast(percentage_laid_off AS DOUBLE) END AS share_laid_off
FROM $layoffs_clean
