-- The records of all topics, with the JSON object that each value starts with as "message".
SELECT * EXCLUDE (pieces, candidate),
       CASE WHEN json_type(candidate) = 'OBJECT' THEN candidate END AS message
FROM (
    SELECT *,
           string_split(value, '}') AS pieces,
           [prefix FOR prefix IN [array_to_string(pieces[1:n], '}') || '}'
                                  FOR n IN range(1, len(pieces))]
            IF json_valid(prefix)][1] AS candidate
    FROM (
        SELECT 'orders_topic' AS topic, * FROM order_messages
        UNION ALL BY NAME SELECT 'clicks_topic' AS topic, * FROM click_messages
        UNION ALL BY NAME SELECT 'errors_topic' AS topic, * FROM error_messages
    )
)
