SELECT instrument_name, count(*) AS trade_count FROM $trades WHERE instrument_name IS NOT NULL GROUP BY instrument_name
