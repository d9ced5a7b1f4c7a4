-- needs: company_votes
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY shared_npi_count DESC, year, entity_id) AS rn
  FROM company_votes WHERE shared_npi_count > 1
) WHERE rn = 1
