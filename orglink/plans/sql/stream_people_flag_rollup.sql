-- needs: stream_directory_tagging
SELECT t.npi, max(t.nonprofit_hosp) AS nonprofit_hosp, max(t.nonprofit_pgp) AS nonprofit_pgp,
       count(*) AS lines, max(d.loaded_at) AS last_loaded_at
FROM stream_directory_tagging t
JOIN (SELECT DISTINCT ON (file_year, line_no) file_year, line_no, loaded_at FROM directory_extract) d
  ON d.file_year = t.year AND d.line_no = t.line_no
WHERE t.npi IS NOT NULL
GROUP BY t.npi
