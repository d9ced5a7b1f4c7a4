-- needs: backfilled_directory_panel, registry_names
SELECT p.*,
       CASE WHEN upper(p.hosp_name) IN (SELECT reg_name FROM registry_names) THEN 1 ELSE 0 END AS nonprofit_hosp,
       CASE WHEN upper(p.org_name) IN (SELECT reg_name FROM registry_names) THEN 1 ELSE 0 END AS nonprofit_pgp
FROM backfilled_directory_panel p
