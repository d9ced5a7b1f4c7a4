-- needs: registry_documents, registry_vocabulary
SELECT DISTINCT d.field, d.zip_prefix, d.text, d.term
FROM (SELECT field, zip_prefix, text,
             unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda t: t NOT IN ('the', 'inc'))) AS term
      FROM registry_documents) d
JOIN registry_vocabulary v USING (field, zip_prefix, term)
