SELECT seq, user_id, amount FROM shop_events WHERE event = 'refund'
