-- needs: company_pairs, directory_entity_ids
SELECT v.year, v.key, i.entity_id, v.entity_name, v.shared_npi_count
FROM (SELECT year, key, entity_name, count(*) AS shared_npi_count FROM company_pairs GROUP BY year, key, entity_name) v
JOIN directory_entity_ids i ON i.channel = 'group' AND i.entity_name = v.entity_name
