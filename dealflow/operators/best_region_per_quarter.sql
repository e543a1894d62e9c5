SELECT deal_close_quarter, regional_office, win_rate_pct, total_deals
FROM quarter_region_benchmark WHERE rank_in_quarter = 1
