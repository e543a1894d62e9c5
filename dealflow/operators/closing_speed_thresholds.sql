SELECT p25, p75, p90 FROM rep_cuts
