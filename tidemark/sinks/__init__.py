"""Writing tables out: files, databases and message or document shapes."""
