SELECT payment_id,
       regexp_full_match(iban, '[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}') AS iban_valid,
       regexp_full_match(beneficiary_bank_bic, '[A-Z]{6}([A-Z0-9]{2}|[A-Z0-9]{5})') AS bic_valid
FROM payments
WHERE iban IS NOT NULL OR beneficiary_bank_bic IS NOT NULL
