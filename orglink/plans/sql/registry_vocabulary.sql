-- needs: registry_documents
SELECT d.field, d.zip_prefix, d.term, ln((1 + n.n_docs) / (1 + d.doc_freq)) + 1 AS idf
FROM (SELECT field, zip_prefix, term, count(DISTINCT (ein, shard)) AS doc_freq
      FROM (SELECT field, zip_prefix, ein, shard, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda t: t NOT IN ('the', 'inc'))) AS term FROM registry_documents)
      GROUP BY field, zip_prefix, term) d
JOIN (SELECT field, zip_prefix, count(*) AS n_docs FROM registry_documents GROUP BY field, zip_prefix) n
  USING (field, zip_prefix)
