-- The exports that have not been loaded yet, in load order.
SELECT
    file_name,
    octet_length(content) AS size_bytes,
    row_number() OVER (ORDER BY file_name) AS load_order,
    count(*) OVER () AS new_files
FROM export_files
ANTI JOIN bronze_transactions ON source_file = file_name
WHERE ends_with(file_name, '.csv')
