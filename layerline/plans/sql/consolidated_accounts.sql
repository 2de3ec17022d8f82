-- Audited consolidation of the accounts extracts: one row per key, the latest extract winning,
-- created_at the key's earliest extract.
WITH valid AS (
    SELECT trim(account_ref) AS account_ref, account_name, address, address_postcode, phone_number, customer_email, raw_data, execution_id, extracted_at
    FROM accounts
    WHERE trim(account_ref) IS NOT NULL AND trim(account_ref) <> ''
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY account_ref ORDER BY extracted_at DESC, raw_data DESC NULLS LAST, account_name DESC NULLS LAST, address DESC NULLS LAST, address_postcode DESC NULLS LAST, phone_number DESC NULLS LAST, customer_email DESC NULLS LAST, raw_data DESC NULLS LAST, execution_id DESC) AS rn,
           min(extracted_at) OVER (PARTITION BY account_ref) AS created_at
    FROM valid
)
SELECT account_ref, account_name, address, address_postcode, phone_number, customer_email, raw_data, created_at, extracted_at AS updated_at, execution_id AS source_execution_id
FROM ranked
WHERE rn = 1
