"""Jobs that incrementally update stored tables as new events arrive."""
