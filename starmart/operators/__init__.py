"""DataFrame -> DataFrame operators: the marts, their parts, reports and data work."""
