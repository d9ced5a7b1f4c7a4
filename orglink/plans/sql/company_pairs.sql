-- needs: extract_roster, backfilled_directory_panel
SELECT r.year, r.npi, r.company1 AS key, r.address1, r.line_no AS r_line,
       p.entity_name, p.hosp_name, p.hosp_ccn, p.org_name, p.street, p.zip,
       p.line_no AS p_line, p.aff_line_no AS p_aff, p.hosp_name AS p_hname
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year, company1, npi, address1 ORDER BY line_no) AS rn
    FROM extract_roster WHERE npi IS NOT NULL AND company1 IS NOT NULL
  ) WHERE rn = 1
) r
JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year, entity_name, org_name, npi, street, zip
                                 ORDER BY line_no, aff_line_no NULLS FIRST, hosp_name NULLS FIRST) AS rn
    FROM (SELECT *, lower(regexp_replace(coalesce(org_name, ''), '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS entity_name
          FROM backfilled_directory_panel WHERE npi IS NOT NULL AND org_name IS NOT NULL)
  ) WHERE rn = 1
) p ON p.year = r.year AND p.npi = r.npi
