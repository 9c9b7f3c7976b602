SELECT column_name, present FROM (VALUES ('quantity_sold', true), ('sentiment', true), ('sales', true),
    ('restaurant_type', true), ('date', true)) AS t(column_name, present)
