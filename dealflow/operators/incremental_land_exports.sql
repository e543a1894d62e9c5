SELECT * FROM opportunities
