SELECT window_start, window_end, avg_cost, cost_count, record_count,
       coalesce(abs(avg_cost - (SELECT mean FROM moments))
                > 3 * (CASE WHEN cost_count > 0 AND (SELECT stddev FROM moments) > 0
                            THEN (SELECT stddev FROM moments) / sqrt(cost_count) END), false) AS is_spike
FROM window_stats
