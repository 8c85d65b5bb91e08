"""Jobs: the download, load and transform stages, reports and whole runs."""
