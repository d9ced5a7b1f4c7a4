-- needs: extract_roster, group_winners
SELECT DISTINCT code3, address1 FROM extract_roster r
WHERE npi IS NOT NULL AND NOT EXISTS (SELECT 1 FROM group_winners w WHERE w.key = r.code3)
