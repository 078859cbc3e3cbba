-- Store every field that keeps a pending bronze row out of staging, without staging anything.
SELECT raw_id, column_name, raw_value, reason FROM $checked_fields WHERE reason IS NOT NULL
