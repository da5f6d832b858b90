"""Table, search-index, JDBC and console writers."""
