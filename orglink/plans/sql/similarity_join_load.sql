-- needs: similarity_term_rows, similarity_query_terms, similarity_registry_terms
SELECT b.field, b.zip_prefix, q.query_texts, r.registry_texts, b.candidate_rows, b.hottest_term, b.hottest_term_rows
FROM (SELECT field, zip_prefix, sum(term_rows) AS candidate_rows,
             min(term) FILTER (WHERE hot = 1) AS hottest_term, max(term_rows) AS hottest_term_rows
      FROM (SELECT *, row_number() OVER (PARTITION BY field, zip_prefix ORDER BY term_rows DESC, term) AS hot
            FROM similarity_term_rows)
      GROUP BY field, zip_prefix) b
JOIN (SELECT field, zip_prefix, count(DISTINCT text) AS query_texts FROM similarity_query_terms GROUP BY field, zip_prefix) q
  USING (field, zip_prefix)
JOIN (SELECT field, zip_prefix, count(DISTINCT text) AS registry_texts FROM similarity_registry_terms GROUP BY field, zip_prefix) r
  USING (field, zip_prefix)
