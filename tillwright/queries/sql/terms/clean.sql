-- First copies of the event log that are valid and have a finite amount.
SELECT * FROM first_copies_of_shop WHERE usable
