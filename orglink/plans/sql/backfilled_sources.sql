-- needs:
SELECT file_year,
  CASE WHEN bool_or(column_name = 'npi') THEN 'npi' END AS npi_src,
  CASE WHEN bool_or(column_name = 'organization_legal_name') THEN 'organization_legal_name'
       WHEN bool_or(column_name = 'org_nm_lead') THEN 'org_nm_lead'
       WHEN bool_or(column_name = 'org_nm') THEN 'org_nm'
       WHEN bool_or(column_name = 'facility_name') THEN 'facility_name' END AS org_src,
  CASE WHEN bool_or(column_name = 'line_1_street_address') THEN 'line_1_street_address'
       WHEN bool_or(column_name = 'adr_ln_1_lead') THEN 'adr_ln_1_lead'
       WHEN bool_or(column_name = 'adr_ln_1') THEN 'adr_ln_1' END AS street_src,
  CASE WHEN bool_or(column_name = 'claims_hosp_ccn_1') THEN 'claims_hosp_ccn_1'
       WHEN bool_or(column_name = 'hosp_afl_1_lead') THEN 'hosp_afl_1_lead'
       WHEN bool_or(column_name = 'hospital_affiliation_ccn_1') THEN 'hospital_affiliation_ccn_1'
       WHEN bool_or(column_name = 'hosp_afl_1') THEN 'hosp_afl_1' END AS ccn_src,
  CASE WHEN bool_or(column_name = 'claims_hosp_lbn_1') THEN 'claims_hosp_lbn_1'
       WHEN bool_or(column_name = 'hosp_afl_lbn_1_lead') THEN 'hosp_afl_lbn_1_lead'
       WHEN bool_or(column_name = 'hosp_afl_lbn_1') THEN 'hosp_afl_lbn_1'
       WHEN bool_or(column_name = 'hospital_affiliation_lbn_1') THEN 'hospital_affiliation_lbn_1' END AS lbn_src,
  CASE WHEN bool_or(column_name = 'zip_code') THEN 'zip_code'
       WHEN bool_or(column_name = 'zip_code_caps') THEN 'zip_code_caps'
       WHEN bool_or(column_name = 'zip_lead') THEN 'zip_lead'
       WHEN bool_or(column_name = 'zip') THEN 'zip' END AS zip_src
FROM (
  SELECT file_year, column_name FROM extract_layouts
  WHERE file_name = 'directory_' || CAST(file_year AS VARCHAR) || '.csv'
  UNION
  SELECT y, c FROM (VALUES (2022), (2023), (2024)) v(y), (VALUES ('hosp_afl_1'), ('hosp_afl_lbn_1')) w(c)
)
GROUP BY file_year
