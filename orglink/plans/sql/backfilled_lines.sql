-- needs: directory_kept, backfill_rows
SELECT k.* EXCLUDE (hosp_afl_1, hosp_afl_lbn_1), CAST(NULL AS BIGINT) AS aff_line_no,
       k.hosp_afl_1, k.hosp_afl_lbn_1
FROM directory_kept k WHERE k.file_year NOT IN (2022, 2023, 2024)
UNION ALL
SELECT k.* EXCLUDE (hosp_afl_1, hosp_afl_lbn_1), b.aff_line_no, b.bf_ccn AS hosp_afl_1, b.bf_name AS hosp_afl_lbn_1
FROM directory_kept k JOIN backfill_rows b USING (file_year, line_no)
