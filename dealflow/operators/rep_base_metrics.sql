SELECT * FROM rep_base
