-- needs: tok, directory_kept, affiliation_ccns, crosswalk_2021
SELECT k.file_year, k.line_no, a.aff_line_no, a.ccn AS bf_ccn, x.xw_name AS bf_name
FROM directory_kept k
LEFT JOIN affiliation_ccns a
  ON a.year = k.file_year
 AND a.npi = (CASE WHEN k.npi IN (SELECT t FROM tok) THEN NULL ELSE k.npi END)
LEFT JOIN crosswalk_2021 x ON x.ccn = a.ccn
WHERE k.file_year IN (2022, 2023, 2024)
