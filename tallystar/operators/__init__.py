"""Generic DataFrame operators, independent of the questionnaire. All are robust to key skew."""
