"""Jobs that wire sources and operators into runnable queries."""
