-- needs: extract_channel_residues
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, npi, company1, address1
    ORDER BY CASE channel WHEN 'hospital' THEN 0 WHEN 'group' THEN 1 ELSE 2 END, line_no) AS rn
  FROM extract_channel_residues
) WHERE rn = 1
