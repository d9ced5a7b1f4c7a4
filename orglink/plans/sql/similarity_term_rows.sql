-- needs: similarity_query_terms, similarity_registry_terms
SELECT q.field, q.zip_prefix, q.term, q.n * r.n AS term_rows
FROM (SELECT field, zip_prefix, term, count(*) AS n FROM similarity_query_terms GROUP BY field, zip_prefix, term) q
JOIN (SELECT field, zip_prefix, term, count(*) AS n FROM similarity_registry_terms GROUP BY field, zip_prefix, term) r
  USING (field, zip_prefix, term)
