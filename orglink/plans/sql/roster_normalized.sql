-- needs: extract_roster
SELECT line_no, id, npi, year, regexp_replace(code7, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS code7, expl7, regexp_replace(code3, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS code3, expl3,
       lower(regexp_replace(company1, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS company1, address1, zip, expl5
FROM extract_roster
