-- needs: extract_roster, company_winners
SELECT DISTINCT company1, address1 FROM extract_roster r
WHERE npi IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_winners w WHERE w.key = r.company1)
