-- uses: stg_line_items
SELECT
    *,
    gross_amount: extended_price,
    discount_amount: (gross_amount::DECIMAL(20, 2) * discount_rate)::DECIMAL(25, 4),
    net_amount: (gross_amount - discount_amount)::DECIMAL(26, 4),
    tax_amount: (net_amount * tax_rate)::DECIMAL(38, 6),
    total_amount: (net_amount + tax_amount)::DECIMAL(38, 6),
    is_late_delivery: commit_date < receipt_date
FROM stg_line_items
