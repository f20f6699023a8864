SELECT max(total_laid_off) AS max_laid_off, max(share_laid_off) AS max_percentage,
       max(percentage_laid_off) AS max_percentage_text,
       min(layoff_date) AS first_date, max(layoff_date) AS last_date
FROM $layoff_shares
