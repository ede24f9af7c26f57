SELECT seq, amount, number IS NOT NULL AS is_number, value AS amount_safe, filled_value AS amount_filled FROM shop
