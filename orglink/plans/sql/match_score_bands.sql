-- needs: match_hospital_residue, match_group_residue, match_company_residue
SELECT channel, field,
       count(*) FILTER (WHERE flag = 1) AS matched,
       count(*) FILTER (WHERE sim > 0 AND flag = 0) AS "between",
       count(*) FILTER (WHERE sim = 0) AS zero
FROM (
  SELECT 'hospital' AS channel, 'name' AS field, similarity_name AS sim, match_on_name AS flag FROM match_hospital_residue
  UNION ALL SELECT 'hospital', 'street', similarity_address, match_on_address FROM match_hospital_residue
  UNION ALL SELECT 'group', 'name', similarity_name, match_on_name FROM match_group_residue
  UNION ALL SELECT 'group', 'street', similarity_address, match_on_address FROM match_group_residue
  UNION ALL SELECT 'company', 'name', similarity_name, match_on_name FROM match_company_residue
  UNION ALL SELECT 'company', 'street', similarity_address, match_on_address FROM match_company_residue
  UNION ALL SELECT c, f, NULL, NULL FROM (VALUES ('hospital'), ('group'), ('company')) a(c), (VALUES ('name'), ('street')) b(f)
) GROUP BY channel, field
