SELECT p75_win_rate, p50_win_rate, mean_win_rate FROM rate_cuts
