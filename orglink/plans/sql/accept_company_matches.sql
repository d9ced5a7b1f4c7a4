-- needs: match_company_residue
SELECT *, coalesce(regexp_matches(upper(best_match_address), '\b(?:(?:P\.?\s*O\.?\s*|POST\s+OFFICE\s+)BOX\b|(?:BOX|P\.?\s*O\.?)\s+\d)'), false) AS is_po_box FROM match_company_residue
WHERE similarity_address >= 0.95 AND NOT coalesce(regexp_matches(upper(best_match_address), '\b(?:(?:P\.?\s*O\.?\s*|POST\s+OFFICE\s+)BOX\b|(?:BOX|P\.?\s*O\.?)\s+\d)'), false)
