-- needs: tok, backfilled_lines, backfilled_sources
SELECT year, line_no, aff_line_no,
       CASE WHEN npi IN (SELECT t FROM tok) THEN NULL ELSE npi END AS npi,
       CASE WHEN org_name IN (SELECT t FROM tok) THEN NULL ELSE org_name END AS org_name,
       CASE WHEN street IN (SELECT t FROM tok) THEN NULL ELSE street END AS street,
       CASE WHEN hosp_ccn IN (SELECT t FROM tok) THEN NULL ELSE hosp_ccn END AS hosp_ccn,
       CASE WHEN hosp_name IN (SELECT t FROM tok) THEN NULL ELSE hosp_name END AS hosp_name,
       CASE WHEN zip IN (SELECT t FROM tok) THEN NULL ELSE zip END AS zip
FROM (
SELECT k.file_year AS year, k.line_no, k.aff_line_no, k.npi,
  CASE s.org_src WHEN 'organization_legal_name' THEN k.organization_legal_name WHEN 'org_nm_lead' THEN k.org_nm_lead
                 WHEN 'org_nm' THEN k.org_nm WHEN 'facility_name' THEN k.facility_name END AS org_name,
  CASE s.street_src WHEN 'line_1_street_address' THEN k.line_1_street_address WHEN 'adr_ln_1_lead' THEN k.adr_ln_1_lead
                    WHEN 'adr_ln_1' THEN k.adr_ln_1 END AS street,
  CASE s.ccn_src WHEN 'claims_hosp_ccn_1' THEN k.claims_hosp_ccn_1 WHEN 'hosp_afl_1_lead' THEN k.hosp_afl_1_lead
                 WHEN 'hospital_affiliation_ccn_1' THEN k.hospital_affiliation_ccn_1 WHEN 'hosp_afl_1' THEN k.hosp_afl_1 END AS hosp_ccn,
  CASE s.lbn_src WHEN 'claims_hosp_lbn_1' THEN k.claims_hosp_lbn_1 WHEN 'hosp_afl_lbn_1_lead' THEN k.hosp_afl_lbn_1_lead
                 WHEN 'hosp_afl_lbn_1' THEN k.hosp_afl_lbn_1 WHEN 'hospital_affiliation_lbn_1' THEN k.hospital_affiliation_lbn_1 END AS hosp_name,
  CASE s.zip_src WHEN 'zip_code' THEN k.zip_code WHEN 'zip_code_caps' THEN k.zip_code_caps
                 WHEN 'zip_lead' THEN k.zip_lead WHEN 'zip' THEN k.zip END AS zip
FROM backfilled_lines k JOIN backfilled_sources s USING (file_year)
)
