-- needs: tok, directory_kept
SELECT DISTINCT ccn, xw_name FROM (
  SELECT CASE WHEN hosp_afl_1_lead IN (SELECT t FROM tok) THEN NULL ELSE hosp_afl_1_lead END AS ccn,
         CASE WHEN hosp_afl_lbn_1_lead IN (SELECT t FROM tok) THEN NULL ELSE hosp_afl_lbn_1_lead END AS xw_name
  FROM directory_kept WHERE file_year = 2021
) WHERE ccn IS NOT NULL
