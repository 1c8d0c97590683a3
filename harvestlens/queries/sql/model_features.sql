WITH records AS ({clean_panel_median})
SELECT * FROM ({labeled_records})
