SELECT * FROM ${chart_entries}
