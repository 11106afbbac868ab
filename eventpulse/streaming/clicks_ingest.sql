SELECT click_id, user_id, url, device_type, click_ts FROM {{decoded_clicks}}
