-- needs: backfill_rows
SELECT file_year AS year, line_no, aff_line_no, bf_ccn AS hosp_afl_1, bf_name AS hosp_afl_lbn_1
FROM backfill_rows
