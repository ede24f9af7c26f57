SELECT line, error_code FROM first_copies_of_feed_records WHERE NOT valid
