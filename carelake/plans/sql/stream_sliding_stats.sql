SELECT window_start, window_end, avg_cost, std_cost, record_count FROM window_stats
