SELECT * FROM $parsed_sessions WHERE usage_geo_id = 'Орвельск, Вельмария'
