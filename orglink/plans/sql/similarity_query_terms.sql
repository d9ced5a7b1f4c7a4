-- needs: extract_channel_residues, registry_vocabulary
SELECT DISTINCT qt.field, qt.zip_prefix, qt.text, qt.term
FROM (SELECT field, zip_prefix, text,
             unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda t: t NOT IN ('the', 'inc'))) AS term
      FROM (SELECT DISTINCT field, zip_prefix, text
            FROM (SELECT 'name' AS field, substr(zip, 1, 2) AS zip_prefix,
                         CASE channel WHEN 'hospital' THEN expl7 WHEN 'group' THEN expl3 ELSE company1 END AS text
                  FROM extract_channel_residues
                  UNION ALL
                  SELECT 'street', substr(zip, 1, 2), address1 FROM extract_channel_residues)
            WHERE zip_prefix IS NOT NULL AND text IS NOT NULL)) qt
JOIN registry_vocabulary v USING (field, zip_prefix, term)
