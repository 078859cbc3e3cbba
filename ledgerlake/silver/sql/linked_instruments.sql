-- The dimension row that each isin links to, with the attributes of its name.
SELECT d.isin, d.instrument_id, d.instrument_name, a.asset, a.direction, a.issuer
FROM dim_instrument d
LEFT JOIN $name_attributes a USING (instrument_name)
WHERE d.isin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.isin ORDER BY d.instrument_id) = 1
