-- Asset, direction and issuer of each traded name, from its naming pattern.
SELECT instrument_name, asset, direction, issuer, trade_count
FROM $traded_names
JOIN $name_attributes USING (instrument_name)
