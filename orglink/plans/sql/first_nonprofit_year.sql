-- needs: tag_directory_nonprofit
SELECT npi, min(year) FILTER (WHERE f) AS first_year, count(*) FILTER (WHERE f) AS years_flagged,
       count(*) AS years_listed
FROM (SELECT npi, year, bool_or(nonprofit_hosp = 1 OR nonprofit_pgp = 1) AS f
      FROM tag_directory_nonprofit WHERE npi IS NOT NULL GROUP BY npi, year)
GROUP BY npi HAVING count(*) FILTER (WHERE f) > 0
