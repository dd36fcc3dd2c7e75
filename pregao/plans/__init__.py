"""Jobs that wire landed sources, operators and the warehouse folder together."""
