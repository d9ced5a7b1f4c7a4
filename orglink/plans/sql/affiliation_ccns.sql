-- needs: tok
SELECT file_year AS year, line_no AS aff_line_no,
       CASE WHEN npi IN (SELECT t FROM tok) THEN NULL ELSE npi END AS npi,
       CASE WHEN c IN (SELECT t FROM tok) THEN NULL ELSE c END AS ccn
FROM (
  SELECT DISTINCT ON (file_year, line_no) file_year, line_no, npi,
         CASE WHEN file_year = 2022 THEN facility_afl_ccn ELSE facility_affiliations_certification_number END AS c
  FROM facility_affiliations
)
