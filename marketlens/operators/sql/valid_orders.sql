SELECT * FROM purchases WHERE status IS DISTINCT FROM 'Cancelled'
