"""Table-level operators: lazy DataFrame -> DataFrame functions."""
