-- uses: priced_lines
SELECT order_key, line_number, COLUMNS('_amount$'), is_late_delivery FROM priced_lines
