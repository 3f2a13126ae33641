SELECT full_visitor_id, ln(1 + 0.5 * (exp(score_a) - 1) + 0.5 * (exp(score_b) - 1)) AS predicted_log_revenue
FROM align_model_predictions WHERE in_template
