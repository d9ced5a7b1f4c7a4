-- needs: extract_roster, registry_vocabulary, registry_tfidf_index, registry_match_rows
WITH texts AS (
  SELECT DISTINCT expl7, address1, zip FROM extract_roster
), docs AS (
  SELECT row_number() OVER () AS qid, expl7, address1, zip, substr(zip, 1, 2) AS zip_prefix FROM texts
), tf AS (
  SELECT field, qid, zip_prefix, term, count(*) AS tf FROM (
    SELECT field, qid, zip_prefix, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda t: t NOT IN ('the', 'inc'))) AS term FROM (
      SELECT 'name' AS field, qid, zip_prefix, expl7 AS text FROM docs
      UNION ALL SELECT 'street', qid, zip_prefix, address1 FROM docs))
  GROUP BY field, qid, zip_prefix, term
), qw AS (
  SELECT field, qid, zip_prefix, term, w / sqrt(sum(w * w) OVER (PARTITION BY field, qid)) AS weight
  FROM (SELECT tf.field, tf.qid, tf.zip_prefix, tf.term, tf.tf * v.idf AS w
        FROM tf JOIN registry_vocabulary v USING (field, zip_prefix, term))
), best AS (
  SELECT * FROM (
    SELECT s.*, CASE s.field WHEN 'name' THEN r.name ELSE r.street END AS match_text,
           row_number() OVER (PARTITION BY s.field, s.qid ORDER BY s.similarity DESC, s.shard, s.ein) AS rn
    FROM (SELECT q.field, q.qid, x.ein, x.shard, round(sum(q.weight * x.weight), 9) AS similarity
          FROM qw q JOIN registry_tfidf_index x
            ON x.field = q.field AND x.zip_prefix = q.zip_prefix AND x.term = q.term
          GROUP BY q.field, q.qid, x.ein, x.shard) s
    JOIN registry_match_rows r ON r.ein = s.ein AND r.shard = s.shard
  ) WHERE rn = 1
)
SELECT d.expl7, d.address1, d.zip, d.zip_prefix,
       n.match_text AS n_text, coalesce(n.similarity, 0.0) AS similarity_name,
       a.match_text AS a_text, coalesce(a.similarity, 0.0) AS similarity_address
FROM docs d
LEFT JOIN best n ON n.field = 'name' AND n.qid = d.qid
LEFT JOIN best a ON a.field = 'street' AND a.qid = d.qid
