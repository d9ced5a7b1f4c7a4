-- needs: roster_name_best
SELECT expl7, address1, zip, zip_prefix,
       CASE WHEN similarity_name >= 0.85 THEN n_text END AS best_match_name, similarity_name,
       CASE WHEN similarity_address >= 0.95 THEN a_text END AS best_match_address, similarity_address
FROM roster_name_best
