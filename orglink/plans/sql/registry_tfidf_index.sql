-- needs: registry_documents, registry_vocabulary
SELECT field, zip_prefix, ein, shard, term, w / sqrt(sum(w * w) OVER (PARTITION BY field, ein, shard)) AS weight
FROM (
  SELECT t.field, t.zip_prefix, t.ein, t.shard, t.term, t.tf * v.idf AS w
  FROM (SELECT field, zip_prefix, ein, shard, term, count(*) AS tf
        FROM (SELECT field, zip_prefix, ein, shard, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda t: t NOT IN ('the', 'inc'))) AS term FROM registry_documents)
        GROUP BY field, zip_prefix, ein, shard, term) t
  JOIN registry_vocabulary v USING (field, zip_prefix, term)
)
