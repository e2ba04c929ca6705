SELECT * EXCLUDE (seq) FROM (${current_hires})
