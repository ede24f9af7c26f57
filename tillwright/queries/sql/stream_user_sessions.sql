SELECT user_id, session_start, session_end, events, purchase_total FROM sessions_of_timely
