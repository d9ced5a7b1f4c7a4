-- needs: directory_kept
SELECT file_year, line_no, n_fields, width, CASE WHEN n_fields < width THEN 1 ELSE 0 END AS short
FROM directory_kept
