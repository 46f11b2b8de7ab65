SELECT * EXCLUDE (id) FROM {purchase_profile}
