-- needs: hospital_votes, group_votes, company_votes
SELECT 'hospital' AS channel, year, key, entity_id, shared_npi_count FROM hospital_votes
UNION ALL SELECT 'group', year, key, entity_id, shared_npi_count FROM group_votes
UNION ALL SELECT 'company', year, key, entity_id, shared_npi_count FROM company_votes
