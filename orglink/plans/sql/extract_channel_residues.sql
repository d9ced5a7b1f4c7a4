-- needs: roster_normalized, unmatched_hospital_codes, unmatched_group_codes, unmatched_company_names
SELECT 'hospital' AS channel, n.* FROM roster_normalized n
WHERE EXISTS (SELECT 1 FROM unmatched_hospital_codes u WHERE regexp_replace(u.code7, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NOT DISTINCT FROM n.code7)
UNION ALL
SELECT 'group', n.* FROM roster_normalized n
WHERE EXISTS (SELECT 1 FROM unmatched_group_codes u WHERE regexp_replace(u.code3, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IS NOT DISTINCT FROM n.code3)
UNION ALL
SELECT 'company', n.* FROM roster_normalized n
WHERE EXISTS (SELECT 1 FROM unmatched_company_names u WHERE lower(regexp_replace(u.company1, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) IS NOT DISTINCT FROM n.company1)
