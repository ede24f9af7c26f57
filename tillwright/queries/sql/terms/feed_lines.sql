SELECT * FROM verdicts_of_parse_of_event_lines
