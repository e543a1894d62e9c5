SELECT mean_days FROM rep_cuts
