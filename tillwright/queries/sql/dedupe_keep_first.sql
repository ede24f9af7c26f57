SELECT seq, event_id, user_id, event, amount, ts FROM first_copies_of_shop_events
