"""Input readers: typed tables, workbook listings and raw sheet cells."""
