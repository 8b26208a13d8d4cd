"""Column-level building blocks: date parsing, exact rounding and labels."""
