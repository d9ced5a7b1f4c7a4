-- needs: company_query_weights, registry_tfidf_index, registry_match_rows
SELECT * EXCLUDE (rn) FROM (
  SELECT s.*, CASE s.field WHEN 'name' THEN r.name ELSE r.street END AS match_text,
         row_number() OVER (PARTITION BY s.field, s.line_no ORDER BY s.similarity DESC, s.shard, s.ein) AS rn
  FROM (SELECT q.field, q.line_no, x.ein, x.shard, round(sum(q.weight * x.weight), 9) AS similarity
        FROM company_query_weights q
        JOIN registry_tfidf_index x ON x.field = q.field AND x.zip_prefix = q.zip_prefix AND x.term = q.term
        GROUP BY q.field, q.line_no, x.ein, x.shard) s
  JOIN registry_match_rows r ON r.ein = s.ein AND r.shard = s.shard
) WHERE rn = 1
