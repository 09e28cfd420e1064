"""Jobs that combine operators: read-only batch views, table maintenance and the
report publisher."""
