SELECT fan_id, race, event_at, viewer_country, device_type, seconds_watched, prediction_clicked,
       merchandising_clicked, delivered_at
FROM kept
WHERE fan_id IS NOT NULL AND race IS NOT NULL AND event_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fan_id, race, event_at
    ORDER BY delivered_at DESC, seconds_watched DESC NULLS LAST,
             merchandising_clicked DESC NULLS LAST, prediction_clicked DESC NULLS LAST,
             device_type DESC NULLS LAST, viewer_country DESC NULLS LAST
) = 1
