SELECT audition_id, msk_business_dt_str, session_date, day_of_week FROM $labelled_sessions
