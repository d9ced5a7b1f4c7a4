-- needs: hospital_pairs, hospital_winners
SELECT key AS code7, entity_id, ska_address, hosp_name, hosp_ccn, pc_address, zip, shared_npi_count, year FROM (
SELECT w.key, w.entity_id, w.shared_npi_count, w.year,
       first(p.address1 ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.address1 IS NOT NULL) AS ska_address,
       first(p.hosp_name ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.hosp_name IS NOT NULL) AS hosp_name,
       first(p.hosp_ccn ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.hosp_ccn IS NOT NULL) AS hosp_ccn,
       first(p.street ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.street IS NOT NULL) AS pc_address,
       first(p.zip ORDER BY r_line, p_line, p_aff NULLS FIRST, p_hname NULLS FIRST) FILTER (WHERE p.zip IS NOT NULL) AS zip
FROM hospital_winners w JOIN hospital_pairs p ON p.year = w.year AND p.key = w.key AND p.entity_name = w.entity_name
GROUP BY w.key, w.entity_id, w.shared_npi_count, w.year
)
WHERE regexp_replace(hosp_name, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') <> ''
