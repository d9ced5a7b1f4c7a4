-- needs: accept_hospital_matches, accept_group_matches, accept_company_matches, registry_match_rows
SELECT * FROM (
  SELECT 'hospital' AS channel, line_no, expl7 AS name, address1, zip_prefix, best_match_name, best_match_address,
         similarity_name, similarity_address FROM accept_hospital_matches
  UNION ALL
  SELECT 'group', line_no, expl3, address1, zip_prefix, best_match_name, best_match_address,
         similarity_name, similarity_address FROM accept_group_matches
  UNION ALL
  SELECT 'company', line_no, company1, address1, zip_prefix, best_match_name, best_match_address,
         similarity_name, similarity_address FROM accept_company_matches
) a
WHERE best_match_name IS NOT NULL AND best_match_address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM registry_match_rows n JOIN registry_match_rows s ON n.ein = s.ein
                  WHERE n.zip_prefix = a.zip_prefix AND s.zip_prefix = a.zip_prefix
                    AND n.name = a.best_match_name AND s.street = a.best_match_address)
