"""Sources and sinks: landed tables, page files, workbooks, versioned tables."""
