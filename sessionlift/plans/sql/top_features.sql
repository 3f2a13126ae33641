SELECT DISTINCT model_name, model_level, feature, mean_gain, feature_rank FROM top_feature_details
