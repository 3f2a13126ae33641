SELECT * FROM typed_records
WHERE origin = 'feed'
QUALIFY row_number() OVER (
    PARTITION BY full_visitor_id, visit_start_time ORDER BY received_at DESC, delivery_id DESC
) = 1
