SELECT * FROM visits ANTI JOIN visit_feed USING (visit_seq)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM {latest_deliveries}
