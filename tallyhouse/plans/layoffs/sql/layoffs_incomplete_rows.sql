SELECT *,
       industry IS NULL OR industry = '' AS no_industry,
       total_laid_off IS NULL AND percentage_laid_off IS NULL AS no_measures
FROM layoffs
WHERE no_industry OR no_measures
