"""Generic DataFrame operators that are independent of the message schema and robust to key skew."""
