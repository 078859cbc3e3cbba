-- The stored cube of result and active accounts by year, asset, direction and issuer.
SELECT
    currency,
    coalesce(trade_year, 'All') AS trade_year,
    coalesce(asset, 'All') AS asset,
    coalesce(direction, 'All') AS direction,
    coalesce(issuer, 'All') AS issuer,
    count(*) AS trade_count,
    count(DISTINCT known_account) AS account_count,
    coalesce(sum(result), 0) AS result_total
FROM (SELECT *, coalesce(year(transaction_date)::VARCHAR, 'Unknown') AS trade_year FROM $labelled_trades) t
GROUP BY t.currency, CUBE (t.trade_year, t.asset, t.direction, t.issuer)
