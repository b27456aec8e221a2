-- uses: snap_customers
SELECT
    changed_at: later.valid_from,
    from_segment: earlier.market_segment,
    to_segment: later.market_segment,
    customer_count: count(*),
    balance_moved: sum(later.account_balance)::DECIMAL(22, 2)
FROM snap_customers earlier
JOIN snap_customers later
  ON later.customer_key = earlier.customer_key AND later.valid_from = earlier.valid_to
WHERE later.market_segment IS DISTINCT FROM earlier.market_segment
GROUP BY ALL
