SELECT * FROM quarter_region_benchmark
