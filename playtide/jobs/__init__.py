"""Jobs that write data: the build, the daily refresh, the public snapshot and their run tracking."""
