SELECT DISTINCT model_id, feature_set, position, term, value FROM model_terms
