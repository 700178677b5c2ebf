SELECT admission_date, count FROM day_counts ORDER BY admission_date
