"""Jobs that compose the operators over named tables in a folder."""
