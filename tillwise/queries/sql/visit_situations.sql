-- Each segmented profile with every last brand that occurs among the customer's visits.
SELECT * FROM {assign_segments} JOIN (SELECT DISTINCT id, ultima_marca_comprada FROM {valid_visits}) USING (id)
