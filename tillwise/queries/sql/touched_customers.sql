SELECT id FROM (
    SELECT id FROM {latest_deliveries} UNION SELECT id FROM visits SEMI JOIN visit_feed USING (visit_seq)
)
WHERE id IS NOT NULL
