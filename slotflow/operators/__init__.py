"""Generic DataFrame operators, parameterized by column name, with no tennis-specific logic."""
