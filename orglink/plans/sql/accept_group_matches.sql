-- needs: match_group_residue
SELECT *, coalesce(upper(best_match_name) LIKE '%CHURCH%' OR upper(best_match_name) LIKE '%MINISTRIES%', false) AS has_religious_word, coalesce(regexp_matches(upper(best_match_address), '\b(?:(?:P\.?\s*O\.?\s*|POST\s+OFFICE\s+)BOX\b|(?:BOX|P\.?\s*O\.?)\s+\d)'), false) AS is_po_box FROM match_group_residue
WHERE (similarity_name > 0.90 OR similarity_address >= 0.95) AND NOT coalesce(upper(best_match_name) LIKE '%CHURCH%' OR upper(best_match_name) LIKE '%MINISTRIES%', false) AND NOT coalesce(regexp_matches(upper(best_match_address), '\b(?:(?:P\.?\s*O\.?\s*|POST\s+OFFICE\s+)BOX\b|(?:BOX|P\.?\s*O\.?)\s+\d)'), false)
