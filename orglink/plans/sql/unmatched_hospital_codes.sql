-- needs: extract_roster, hospital_winners
SELECT DISTINCT code7, address1 FROM extract_roster r
WHERE npi IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospital_winners w WHERE w.key = r.code7)
