-- needs: tok
SELECT DISTINCT upper(name) AS reg_name FROM exempt_orgs
WHERE name IS NOT NULL AND name NOT IN (SELECT t FROM tok)
