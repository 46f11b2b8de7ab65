SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       CASE WHEN endpoint IN ('segment', 'price', 'routed') THEN endpoint ELSE 'other' END AS route,
       count(*) AS n_requests, count(*) - count(instances) AS n_rejected,
       coalesce(sum(len(instances)), 0)::BIGINT AS n_instances
FROM {parsed_requests}
GROUP BY ALL
