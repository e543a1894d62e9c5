SELECT * FROM rep_performance
