SELECT * FROM visit_feed
QUALIFY row_number() OVER (PARTITION BY visit_seq ORDER BY received_at DESC, delivery_id DESC) = 1
