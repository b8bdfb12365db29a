SELECT * FROM followup_schedule
