-- uses: usable_deliveries
SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM usable_deliveries
