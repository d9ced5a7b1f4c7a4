-- needs: tok
SELECT file_year, line_no,
       CASE WHEN npi IN (SELECT t FROM tok) THEN NULL ELSE npi END AS npi,
       CASE WHEN ind_pac_id IN (SELECT t FROM tok) THEN NULL ELSE ind_pac_id END AS ind_pac_id,
       CASE WHEN facility_type IN (SELECT t FROM tok) THEN NULL ELSE facility_type END AS facility_type,
       CASE WHEN facility_afl_ccn IN (SELECT t FROM tok) THEN NULL ELSE facility_afl_ccn END AS facility_afl_ccn,
       CASE WHEN facility_affiliations_certification_number IN (SELECT t FROM tok) THEN NULL
            ELSE facility_affiliations_certification_number END AS facility_affiliations_certification_number,
       CASE WHEN parent_ccn IN (SELECT t FROM tok) THEN NULL ELSE parent_ccn END AS parent_ccn
FROM facility_affiliations
