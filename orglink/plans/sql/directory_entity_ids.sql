-- needs: backfilled_directory_panel
SELECT channel, entity_name,
       row_number() OVER (PARTITION BY channel ORDER BY year, line_no, aff_line_no NULLS FIRST, hosp_name NULLS FIRST) AS entity_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY channel, entity_name
                               ORDER BY year, line_no, aff_line_no NULLS FIRST, hosp_name NULLS FIRST) AS rn
  FROM (
    SELECT 'hospital' AS channel, lower(regexp_replace(coalesce(hosp_name, ''), '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS entity_name,
           year, line_no, aff_line_no, hosp_name
    FROM backfilled_directory_panel WHERE npi IS NOT NULL
    UNION ALL
    SELECT 'group', lower(regexp_replace(coalesce(org_name, ''), '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), year, line_no, aff_line_no, hosp_name
    FROM backfilled_directory_panel WHERE npi IS NOT NULL
  )
) WHERE rn = 1
