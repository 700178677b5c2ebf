SELECT n, mean, stddev FROM moments
