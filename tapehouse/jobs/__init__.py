"""Jobs that update or report on the warehouse. Each is safe to interrupt at any point and rerun."""
