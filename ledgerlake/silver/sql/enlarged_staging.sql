-- Staging after the pending bronze rows have been added.
FROM stg_transactions UNION ALL BY NAME FROM $stage_bronze_rows
