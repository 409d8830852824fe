-- The delivered billing records with a readable amount, each bound by its own file's header.
SELECT * FROM {{sources/billing_scan}} WHERE amount IS NOT NULL
