SELECT unknown_swipes.*, row_no AS register_row, holder
FROM {unknown_swipes_report} unknown_swipes LEFT JOIN {first_register_entries} USING (card_no)
