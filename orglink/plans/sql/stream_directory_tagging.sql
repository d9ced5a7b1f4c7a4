-- needs: build_directory_panel, registry_names
SELECT year, line_no, npi, org_name, hosp_name,
       CASE WHEN upper(hosp_name) IN (SELECT reg_name FROM registry_names) THEN 1 ELSE 0 END AS nonprofit_hosp,
       CASE WHEN upper(org_name) IN (SELECT reg_name FROM registry_names) THEN 1 ELSE 0 END AS nonprofit_pgp
FROM build_directory_panel
