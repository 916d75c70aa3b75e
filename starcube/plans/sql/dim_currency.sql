-- Currency dimension: code and name as read.
SELECT currency_code AS currency_id, name FROM currencies
