-- key: topic, partition, offset

SELECT topic, partition, "offset", decode(list_filter(headers, lambda h: h.key = 'traceparent')[1].value) AS trace_id,
       list_filter(headers, lambda h: h.key = 'traceparent')[1].value IS NOT NULL AS has_trace
FROM feed_messages
