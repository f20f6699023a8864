SELECT * EXCLUDE (share_laid_off),
       rank() OVER (ORDER BY funds_raised_millions DESC NULLS LAST) AS funds_rank
FROM $layoff_shares
WHERE share_laid_off = 1
