SELECT * FROM sessions_of_clean
