SELECT row_position, * EXCLUDE (row_position) FROM ({export_sorted_panel}) WHERE row_position < 30
