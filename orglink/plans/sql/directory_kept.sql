-- needs: directory_widths
SELECT d.*, w.width
FROM (SELECT DISTINCT ON (file_year, line_no) * FROM directory_extract) d
JOIN directory_widths w USING (file_year)
WHERE d.n_fields <= w.width
