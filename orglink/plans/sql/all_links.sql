-- needs: link_hospital_codes, link_group_codes, link_company_names
SELECT 'hospital' AS channel, code7 AS key, year, entity_id, shared_npi_count FROM link_hospital_codes
UNION ALL SELECT 'group', code3, year, entity_id, shared_npi_count FROM link_group_codes
UNION ALL SELECT 'company', company1, year, entity_id, shared_npi_count FROM link_company_names
