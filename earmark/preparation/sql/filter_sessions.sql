SELECT * FROM $filter_date_range WHERE usage_geo_id = 'Орвельск, Вельмария'
