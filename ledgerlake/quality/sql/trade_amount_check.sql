-- Trades whose amount disagrees with quantity, price and fee.
SELECT
    stg_transaction_id,
    account,
    amount,
    -(quantity::DECIMAL(20, 0) * price) - coalesce(fee, 0) AS expected_amount,
    amount - expected_amount AS difference,
    if(sign(amount) * sign(expected_amount) = -1, 'sign', 'size') AS finding
FROM $trades
WHERE transaction_currency = instrument_currency AND abs(difference) > 0.01
