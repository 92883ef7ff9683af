SELECT fan_id,
       first(fan_id) OVER (PARTITION BY {key:fan_id} ORDER BY events DESC, fan_id) AS usual_fan_id,
       events
FROM (SELECT fan_id, count(*) AS events FROM fan_events WHERE fan_id IS NOT NULL GROUP BY fan_id)
QUALIFY fan_id <> usual_fan_id
