SELECT * FROM (VALUES
    ('SELLOUT', 'scrapper_pos_qty'),
    ('SELLOUT', 'scrapper_pos_sales'),
    ('SELLOUT', 'scrapper_rows'),
    ('INVENTORY', 'scrapper_curr_on_hand_qty'),
    ('INVENTORY', 'scrapper_rows')
) AS t (report_type, metric)
