-- needs: company_pairs, company_winners
SELECT key AS company1, entity_id, ska_address, org_name, pc_address, zip, shared_npi_count, year FROM (
SELECT w.key, w.entity_id, w.shared_npi_count, w.year,
       first(p.address1 ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.address1 IS NOT NULL) AS ska_address,
       first(p.org_name ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.org_name IS NOT NULL) AS org_name,
       first(p.street ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.street IS NOT NULL) AS pc_address,
       first(p.zip ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.zip IS NOT NULL) AS zip
FROM company_winners w JOIN company_pairs p ON p.year = w.year AND p.key = w.key AND p.entity_name = w.entity_name
GROUP BY w.key, w.entity_id, w.shared_npi_count, w.year
)
