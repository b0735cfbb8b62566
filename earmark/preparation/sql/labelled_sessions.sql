SELECT *,
       ['понедельник', 'вторник', 'среда', 'четверг', 'пятница', 'суббота', 'воскресенье'][isodow(session_date)]
           AS day_of_week
FROM $dated_sessions
