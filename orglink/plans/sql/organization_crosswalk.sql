-- needs: link_hospital_codes, link_group_codes, link_company_names, accept_hospital_matches, accept_group_matches, accept_company_matches, extract_channel_residues, registry_names
SELECT 'hospital' AS channel, 'link' AS source, code7 AS key, hosp_name AS matched_name, pc_address AS matched_street,
       CASE WHEN upper(hosp_name) IN (SELECT reg_name FROM registry_names) THEN 1 ELSE 0 END AS in_registry
FROM link_hospital_codes
UNION ALL
SELECT 'group', 'link', code3, org_name, pc_address,
       CASE WHEN upper(org_name) IN (SELECT reg_name FROM registry_names) THEN 1 ELSE 0 END FROM link_group_codes
UNION ALL
SELECT 'company', 'link', company1, org_name, pc_address,
       CASE WHEN upper(org_name) IN (SELECT reg_name FROM registry_names) THEN 1 ELSE 0 END FROM link_company_names
UNION ALL
SELECT DISTINCT 'hospital', 'fuzzy', e.code7, a.best_match_name, a.best_match_address, 1
FROM accept_hospital_matches a JOIN extract_channel_residues e ON e.channel = 'hospital' AND e.line_no = a.line_no
UNION ALL
SELECT DISTINCT 'group', 'fuzzy', e.code3, a.best_match_name, a.best_match_address, 1
FROM accept_group_matches a JOIN extract_channel_residues e ON e.channel = 'group' AND e.line_no = a.line_no
UNION ALL
SELECT DISTINCT 'company', 'fuzzy', e.company1, a.best_match_name, a.best_match_address, 1
FROM accept_company_matches a JOIN extract_channel_residues e ON e.channel = 'company' AND e.line_no = a.line_no
