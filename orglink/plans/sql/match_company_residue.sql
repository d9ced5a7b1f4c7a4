-- needs: extract_channel_residues, company_best
SELECT line_no, company1, address1, zip, zip_prefix,
       CASE WHEN similarity_name > 0.9 THEN n_text END AS best_match_name, similarity_name,
       CASE WHEN similarity_name > 0.9 THEN 1 ELSE 0 END AS match_on_name,
       CASE WHEN similarity_address >= 0.95 THEN a_text END AS best_match_address, similarity_address,
       CASE WHEN similarity_address >= 0.95 THEN 1 ELSE 0 END AS match_on_address,
       CASE WHEN similarity_name > 0.9 OR similarity_address >= 0.95 THEN 1 ELSE 0 END AS match_either
FROM (
  SELECT e.line_no, e.company1, e.address1, e.zip, substr(e.zip, 1, 2) AS zip_prefix,
         n.match_text AS n_text, coalesce(n.similarity, 0.0) AS similarity_name,
         a.match_text AS a_text, coalesce(a.similarity, 0.0) AS similarity_address
  FROM extract_channel_residues e
  LEFT JOIN company_best n ON n.field = 'name' AND n.line_no = e.line_no
  LEFT JOIN company_best a ON a.field = 'street' AND a.line_no = e.line_no
  WHERE e.channel = 'company'
)
