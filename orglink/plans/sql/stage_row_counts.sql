-- needs: extract_channel_residues, combine_residues, match_hospital_residue, match_group_residue, match_company_residue, accept_hospital_matches, accept_group_matches, accept_company_matches
SELECT 'residue_hospital' AS stage, (SELECT count(*) FROM extract_channel_residues WHERE channel = 'hospital') AS rows
UNION ALL SELECT 'residue_group', (SELECT count(*) FROM extract_channel_residues WHERE channel = 'group')
UNION ALL SELECT 'residue_company', (SELECT count(*) FROM extract_channel_residues WHERE channel = 'company')
UNION ALL SELECT 'residue_combined', (SELECT count(*) FROM combine_residues)
UNION ALL SELECT 'scored_hospital', (SELECT count(*) FROM match_hospital_residue)
UNION ALL SELECT 'scored_group', (SELECT count(*) FROM match_group_residue)
UNION ALL SELECT 'scored_company', (SELECT count(*) FROM match_company_residue)
UNION ALL SELECT 'accepted_hospital', (SELECT count(*) FROM accept_hospital_matches)
UNION ALL SELECT 'accepted_group', (SELECT count(*) FROM accept_group_matches)
UNION ALL SELECT 'accepted_company', (SELECT count(*) FROM accept_company_matches)
