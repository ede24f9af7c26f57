SELECT * FROM verdicts_of_rows_of_event_resends
