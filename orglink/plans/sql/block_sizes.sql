-- needs: registry_match_rows, extract_channel_residues
SELECT zip_prefix, count(*) FILTER (WHERE src = 'registry') AS registry_rows,
       count(*) FILTER (WHERE src = 'hospital') AS hospital_rows,
       count(*) FILTER (WHERE src = 'group') AS group_rows,
       count(*) FILTER (WHERE src = 'company') AS company_rows
FROM (SELECT zip_prefix, 'registry' AS src FROM registry_match_rows
      UNION ALL SELECT substr(zip, 1, 2), channel FROM extract_channel_residues)
GROUP BY zip_prefix
