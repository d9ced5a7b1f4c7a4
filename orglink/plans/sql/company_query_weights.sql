-- needs: extract_channel_residues, registry_vocabulary
SELECT field, line_no, zip_prefix, term, w / sqrt(sum(w * w) OVER (PARTITION BY field, line_no)) AS weight
FROM (
  SELECT q.field, q.line_no, q.zip_prefix, q.term, q.tf * v.idf AS w
  FROM (SELECT field, line_no, zip_prefix, term, count(*) AS tf FROM (
          SELECT field, line_no, zip_prefix, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda t: t NOT IN ('the', 'inc'))) AS term FROM (
            SELECT 'name' AS field, line_no, substr(zip, 1, 2) AS zip_prefix, company1 AS text
            FROM extract_channel_residues WHERE channel = 'company'
            UNION ALL
            SELECT 'street', line_no, substr(zip, 1, 2), address1
            FROM extract_channel_residues WHERE channel = 'company'))
        GROUP BY field, line_no, zip_prefix, term) q
  JOIN registry_vocabulary v USING (field, zip_prefix, term)
)
