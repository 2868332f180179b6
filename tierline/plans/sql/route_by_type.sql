SELECT * FROM entity_extract WHERE entity_type = 'customer'
