-- needs: backfilled_directory_panel
SELECT year, column_name FROM (
  SELECT y.year,
         unnest(['npi', 'year', 'org_name', 'street', 'hosp_ccn', 'hosp_name', 'zip']) AS column_name,
         unnest([coalesce(c.npi, 0), coalesce(c.n, 0), coalesce(c.org_name, 0), coalesce(c.street, 0),
                 coalesce(c.hosp_ccn, 0), coalesce(c.hosp_name, 0), coalesce(c.zip, 0)]) AS n
  FROM range(2013, 2025) y(year)
  LEFT JOIN (SELECT year, count(npi) AS npi, count(*) AS n, count(org_name) AS org_name, count(street) AS street,
                    count(hosp_ccn) AS hosp_ccn, count(hosp_name) AS hosp_name, count(zip) AS zip
             FROM backfilled_directory_panel GROUP BY year) c ON c.year = y.year
) WHERE n = 0
