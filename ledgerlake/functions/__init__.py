"""Column expressions shared by the jobs: text cleaning, name parsing, money and dates."""
