"""Reusable DataFrame operators that are independent of the event schema and give exact results under any data skew."""
